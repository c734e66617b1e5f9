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
ev AS (
    SELECT DISTINCT series_id, event_code, md5('42:' || CAST(series_id AS VARCHAR) || '_' || event_code) AS h FROM scored
),
num AS (SELECT *, row_number() OVER (ORDER BY h) AS pos, count(*) OVER () AS g FROM ev),
splits AS (
    SELECT series_id, event_code,
        CASE WHEN pos <= ceil(0.15 * g) THEN 'test'
             WHEN pos <= ceil(0.15 * g) + ceil((0.15 / 0.85) * (g - ceil(0.15 * g))) THEN 'val'
             ELSE 'train' END AS split
    FROM num
),
val AS (SELECT s.* FROM scored s JOIN splits USING (series_id, event_code) WHERE split = 'val'),
vranked AS (
    SELECT *, row_number() OVER (PARTITION BY model, run_id, series_id, event_code ORDER BY proba DESC, driver_number) AS r
    FROM val
),
vrace AS (
    SELECT model, run_id, series_id, event_code, min(CASE WHEN y_true = 1 THEN r END) AS best FROM vranked GROUP BY ALL
),
vhits AS (
    SELECT model, avg(CAST(best <= 1 AS DOUBLE)) AS race_top1 FROM vrace WHERE best IS NOT NULL GROUP BY model
),
raw AS (
    SELECT c.model, coalesce(h.race_top1, 1.0) AS raw
    FROM (SELECT DISTINCT model FROM model_catalog WHERE enabled) c LEFT JOIN vhits h USING (model)
),
weights AS (
    SELECT model, raw, CASE WHEN sum(raw) OVER () > 0 THEN raw / sum(raw) OVER () ELSE 1.0 / count(*) OVER () END AS weight
    FROM raw
),
ranked AS (SELECT *, rank() OVER (PARTITION BY model, run_id, series_id, event_code ORDER BY proba DESC) AS rk FROM scored)
SELECT run_id, series_id, event_code, driver_number, sum(coalesce(weight, 0.0) / (60.0 + rk)) AS proba_ensemble
FROM ranked LEFT JOIN weights USING (model) GROUP BY ALL
