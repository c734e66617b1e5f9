WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model, run_id, series_id, event_code, driver_number
                                     ORDER BY scored_at DESC, log_id DESC) AS rn
        FROM prediction_log
    ) WHERE rn = 1 AND proba IS NOT NULL AND NOT isnan(proba)
),
winners AS (
    SELECT DISTINCT series_id, year, round, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS driver_number
    FROM session_results WHERE session = 'R' AND ClassifiedPosition = '1'
),
scored AS (
    SELECT l.model, l.run_id, l.series_id, l.event_code, l.driver_number, l.year, l.round, l.proba,
        CASE WHEN w.driver_number IS NOT NULL THEN 1 ELSE 0 END AS y_true
    FROM latest l LEFT JOIN winners w
      ON w.series_id = l.series_id AND w.year = l.year AND w.round = l.round AND w.driver_number = l.driver_number
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, run_id, series_id, event_code
                                 ORDER BY proba DESC, driver_number) AS r
    FROM scored
),
per_race AS (
    SELECT model, run_id, series_id, event_code, min(CASE WHEN y_true = 1 THEN r END) AS best
    FROM ranked GROUP BY ALL
),
hits AS (
    SELECT model, count_if(best IS NOT NULL) AS n_races,
        coalesce(avg(CASE WHEN best IS NOT NULL THEN CAST(best <= 1 AS DOUBLE) END), 0.0) AS race_top1,
        coalesce(avg(CASE WHEN best IS NOT NULL THEN CAST(best <= 3 AS DOUBLE) END), 0.0) AS race_top3
    FROM per_race GROUP BY model
)
SELECT * FROM hits
