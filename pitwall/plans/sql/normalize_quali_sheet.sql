WITH t AS (
    SELECT series_id, event_code, POS AS grid_pos, NO AS driver_number, TEAM AS team, DRIVER AS driver, Abbreviation,
        LAPS AS quali_laps, (CASE WHEN lower(regexp_replace(CAST(Q1 AS VARCHAR), '\s', '', 'g')) IN ('', '-', 'nan', 'none') THEN NULL WHEN regexp_matches(regexp_replace(CAST(Q1 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Q1 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$', 1) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q1 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$', 2) AS DOUBLE) WHEN regexp_matches(regexp_replace(CAST(Q1 AS VARCHAR), '\s', '', 'g'), '^((?:\d+(?:\.\d*)?|\.\d+))$') THEN TRY_CAST(regexp_replace(CAST(Q1 AS VARCHAR), '\s', '', 'g') AS DOUBLE) END) AS q1_s, (CASE WHEN lower(regexp_replace(CAST(Q2 AS VARCHAR), '\s', '', 'g')) IN ('', '-', 'nan', 'none') THEN NULL WHEN regexp_matches(regexp_replace(CAST(Q2 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Q2 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$', 1) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q2 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$', 2) AS DOUBLE) WHEN regexp_matches(regexp_replace(CAST(Q2 AS VARCHAR), '\s', '', 'g'), '^((?:\d+(?:\.\d*)?|\.\d+))$') THEN TRY_CAST(regexp_replace(CAST(Q2 AS VARCHAR), '\s', '', 'g') AS DOUBLE) END) AS q2_s, (CASE WHEN lower(regexp_replace(CAST(Q3 AS VARCHAR), '\s', '', 'g')) IN ('', '-', 'nan', 'none') THEN NULL WHEN regexp_matches(regexp_replace(CAST(Q3 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Q3 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$', 1) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q3 AS VARCHAR), '\s', '', 'g'), '^(\d+):((?:\d+(?:\.\d*)?|\.\d+))$', 2) AS DOUBLE) WHEN regexp_matches(regexp_replace(CAST(Q3 AS VARCHAR), '\s', '', 'g'), '^((?:\d+(?:\.\d*)?|\.\d+))$') THEN TRY_CAST(regexp_replace(CAST(Q3 AS VARCHAR), '\s', '', 'g') AS DOUBLE) END) AS q3_s
    FROM quali_sheets
)
SELECT *, least(q1_s, q2_s, q3_s) AS quali_best_s FROM t
