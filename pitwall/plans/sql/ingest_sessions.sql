WITH counts AS (
    SELECT series_id, year, round, session, 'laps' AS "table", count(*) AS "rows" FROM lap_times GROUP BY ALL
    UNION ALL SELECT series_id, year, round, session, 'results', count(*) FROM session_results GROUP BY ALL
    UNION ALL SELECT series_id, year, round, session, 'weather', count(*) FROM weather_samples GROUP BY ALL
),
failed AS (
    SELECT DISTINCT series_id, year, round, session FROM session_manifest m
    WHERE NOT EXISTS (SELECT 1 FROM counts c WHERE c.series_id = m.series_id AND c.year = m.year
                      AND c.round = m.round AND c.session = m.session)
)
SELECT * FROM counts UNION ALL SELECT series_id, year, round, session, 'ERROR', 0 FROM failed
