WITH d AS (SELECT DISTINCT * FROM session_results),
p AS (
    SELECT series_id, year, round, session, DriverNumber, Abbreviation,
        (CASE WHEN regexp_matches(regexp_replace(CAST(Q1 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Q1 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q1 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q1 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q1 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS q1_s, (CASE WHEN regexp_matches(regexp_replace(CAST(Q2 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Q2 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q2 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q2 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q2 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS q2_s, (CASE WHEN regexp_matches(regexp_replace(CAST(Q3 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Q3 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q3 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q3 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Q3 AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS q3_s, (CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS race_time_s,
        CAST(Position AS DOUBLE) AS Position, CAST(GridPosition AS DOUBLE) AS GridPosition, CAST(Points AS DOUBLE) AS Points, CAST(Laps AS DOUBLE) AS Laps
    FROM d
)
SELECT series_id, year, round, session, DriverNumber, Abbreviation,
    coalesce(q1_s, median(q1_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(q1_s) OVER (PARTITION BY series_id, year, round, session)) AS q1_s,
    coalesce(q2_s, median(q2_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(q2_s) OVER (PARTITION BY series_id, year, round, session)) AS q2_s,
    coalesce(q3_s, median(q3_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(q3_s) OVER (PARTITION BY series_id, year, round, session)) AS q3_s,
    coalesce(race_time_s, median(race_time_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(race_time_s) OVER (PARTITION BY series_id, year, round, session)) AS race_time_s,
    coalesce(Position, median(Position) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(Position) OVER (PARTITION BY series_id, year, round, session)) AS Position,
    coalesce(GridPosition, median(GridPosition) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(GridPosition) OVER (PARTITION BY series_id, year, round, session)) AS GridPosition,
    coalesce(Points, median(Points) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(Points) OVER (PARTITION BY series_id, year, round, session)) AS Points,
    coalesce(Laps, median(Laps) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(Laps) OVER (PARTITION BY series_id, year, round, session)) AS Laps
FROM p
