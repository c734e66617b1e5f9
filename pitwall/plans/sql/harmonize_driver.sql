WITH has AS (
    SELECT series_id, year, round, session, bool_or(Driver IS NOT NULL) AS has_driver FROM lap_times GROUP BY series_id, year, round, session
),
lookup AS (
    SELECT DISTINCT series_id, year, round, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS car, Abbreviation
    FROM session_results
    WHERE session = 'R' AND Abbreviation IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) IS NOT NULL
)
SELECT l.series_id, l.year, l.round, l.session, l.DriverNumber, l.LapNumber,
    CASE WHEN h.has_driver THEN l.Driver ELSE k.Abbreviation END AS Abbreviation
FROM lap_times l
JOIN has h USING (series_id, year, round, session)
LEFT JOIN lookup k
  ON NOT h.has_driver AND k.series_id = l.series_id AND k.year = l.year AND k.round = l.round
 AND k.car = (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END)
