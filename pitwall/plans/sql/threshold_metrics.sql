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
c AS (
    SELECT model, count(*) AS n,
        count_if(y_true = 1 AND proba >= 0.5) AS tp, count_if(y_true <> 1 AND proba >= 0.5) AS fp,
        count_if(y_true = 1 AND proba < 0.5) AS fn, count_if(y_true <> 1 AND proba < 0.5) AS tn
    FROM scored GROUP BY model
),
r AS (
    SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
        CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
    FROM c
)
SELECT model, n, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
