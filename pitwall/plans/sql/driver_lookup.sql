SELECT DISTINCT series_id, year, round, session, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS driver_number, Abbreviation
FROM session_results WHERE Abbreviation IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) IS NOT NULL
