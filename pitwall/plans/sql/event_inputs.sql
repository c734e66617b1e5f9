WITH m AS (SELECT *, replace(replace(path, '\\', '/'), '\', '/') AS p FROM session_manifest)
SELECT series_id, year, round,
    max_by(CASE WHEN session = 'Q' AND "table" = 'laps' THEN p END, CASE WHEN session = 'Q' AND "table" = 'laps' THEN (ingested_at, p) END) AS q_laps_path,
    max_by(CASE WHEN session = 'R' AND "table" = 'laps' THEN p END, CASE WHEN session = 'R' AND "table" = 'laps' THEN (ingested_at, p) END) AS r_laps_path,
    max_by(CASE WHEN session = 'R' AND "table" = 'results' THEN p END, CASE WHEN session = 'R' AND "table" = 'results' THEN (ingested_at, p) END) AS r_results_path,
    max_by(CASE WHEN session = 'Q' AND "table" = 'weather' THEN p END, CASE WHEN session = 'Q' AND "table" = 'weather' THEN (ingested_at, p) END) AS q_weather_path,
    max_by(CASE WHEN session = 'R' AND "table" = 'weather' THEN p END, CASE WHEN session = 'R' AND "table" = 'weather' THEN (ingested_at, p) END) AS r_weather_path
FROM m GROUP BY series_id, year, round
