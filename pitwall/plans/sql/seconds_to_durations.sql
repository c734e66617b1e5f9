WITH s AS (SELECT series_id, year, round, session, DriverNumber, LapNumber, (CASE WHEN regexp_matches(regexp_replace(CAST(LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS lap_time_s FROM lap_times),
m AS (SELECT *, CAST(round(lap_time_s * 1000000.0) AS BIGINT) AS us FROM s),
d AS (SELECT *, CAST(floor(us / 86400000000.0) AS BIGINT) AS days FROM m),
r AS (SELECT *, us - days * 86400000000 AS rest FROM d)
SELECT series_id, year, round, session, DriverNumber, LapNumber, lap_time_s,
    CASE WHEN us IS NOT NULL THEN CAST(days AS VARCHAR) || CASE WHEN days < 0 THEN ' days +' ELSE ' days ' END
        || printf('%02d:%02d:%02d.%06d', rest // 3600000000, (rest % 3600000000) // 60000000,
                  (rest % 60000000) // 1000000, rest % 1000000) END AS lap_time_text
FROM r
