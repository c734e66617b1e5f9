WITH laps_d AS (
    SELECT DISTINCT * FROM lap_times WHERE session = 'R'
),
has AS (
    SELECT series_id, year, round, session, bool_or(Driver IS NOT NULL) AS has_driver FROM laps_d GROUP BY series_id, year, round, session
),
lookup AS (
    SELECT DISTINCT series_id, year, round, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS car, Abbreviation
    FROM session_results
    WHERE session = 'R' AND Abbreviation IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) IS NOT NULL
),
hl AS (
    SELECT l.*, CASE WHEN h.has_driver THEN l.Driver ELSE k.Abbreviation END AS Abbreviation,
           (CASE WHEN regexp_matches(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS lap_time_s, coalesce(lower(regexp_replace(CAST(l.Deleted AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS is_deleted
    FROM laps_d l
    JOIN has h USING (series_id, year, round, session)
    LEFT JOIN lookup k
      ON NOT h.has_driver AND k.series_id = l.series_id AND k.year = l.year AND k.round = l.round
     AND k.car = (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END)
),
fenced AS (
    SELECT *,
        count(lap_time_s) OVER w AS n_timed,
        quantile_cont(lap_time_s, 0.25) OVER w AS q1,
        quantile_cont(lap_time_s, 0.75) OVER w AS q3
    FROM hl WHERE Abbreviation IS NOT NULL
    WINDOW w AS (PARTITION BY series_id, year, round, session, Abbreviation)
),
bounds AS (
    SELECT *,
        CASE WHEN n_timed >= 3 THEN greatest(40.0, q1 - 1.5 * (q3 - q1)) ELSE 40.0 END AS fence_lo,
        CASE WHEN n_timed >= 3 THEN least(240.0, q3 + 1.5 * (q3 - q1)) ELSE 240.0 END AS fence_hi
    FROM fenced
),
valid AS (
    SELECT * FROM bounds WHERE NOT is_deleted AND lap_time_s >= fence_lo AND lap_time_s <= fence_hi
)
SELECT series_id, year, round, session, Abbreviation,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'SOFT') END AS laps_SOFT,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'MEDIUM') END AS laps_MEDIUM,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'HARD') END AS laps_HARD,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'INTERMEDIATE') END AS laps_INTERMEDIATE,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'WET') END AS laps_WET
FROM valid GROUP BY ALL
