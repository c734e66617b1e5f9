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
pts AS (
    SELECT model, proba AS threshold, count_if(y_true = 1) AS pos, count_if(y_true <> 1) AS neg
    FROM scored GROUP BY ALL
),
curve AS (
    SELECT *,
        sum(pos) OVER (PARTITION BY model ORDER BY threshold DESC) AS cum_pos,
        sum(neg) OVER (PARTITION BY model ORDER BY threshold DESC) AS cum_neg,
        sum(pos) OVER (PARTITION BY model) AS n_pos,
        sum(neg) OVER (PARTITION BY model) AS n_neg
    FROM pts
)
SELECT model, CASE WHEN max(n_pos) > 0 THEN sum(pos * (cum_pos / (cum_pos + cum_neg))) / max(n_pos) END AS pr_auc
FROM curve GROUP BY model
