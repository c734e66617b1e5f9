WITH laps AS (
    SELECT series_id, year, round, CAST(TRY_CAST(trim(DriverNumber) AS DOUBLE) AS INTEGER) AS driver_number, LapNumber,
        regexp_extract(trim("Time"), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', ['d', 'h', 'm', 's']) AS timed_at,
        regexp_extract(trim(LapTime), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', ['d', 'h', 'm', 's']) AS lap,
        regexp_matches(trim(PitInTime), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') AS pits
    FROM lap_times WHERE session = 'R'
),
timed AS (
    SELECT series_id, year, round, driver_number, LapNumber, pits,
        TRY_CAST(timed_at.d AS DOUBLE) * 86400 + TRY_CAST(timed_at.h AS DOUBLE) * 3600 + TRY_CAST(timed_at.m AS DOUBLE) * 60 + TRY_CAST(timed_at.s AS DOUBLE) AS at_s,
        TRY_CAST(lap.d AS DOUBLE) * 86400 + TRY_CAST(lap.h AS DOUBLE) * 3600 + TRY_CAST(lap.m AS DOUBLE) * 60 + TRY_CAST(lap.s AS DOUBLE) AS lap_s,
        max(LapNumber) OVER (PARTITION BY series_id, year, round, driver_number) AS laps
    FROM laps WHERE driver_number IS NOT NULL
),
cars AS (
    SELECT series_id, year, round, driver_number, laps, min(at_s) FILTER (LapNumber = laps) AS time_s, min(lap_s) AS best_lap_s,
        count(DISTINCT LapNumber) FILTER (pits) AS pit_stops
    FROM timed GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER race AS position, first_value(laps) OVER race AS leader_laps, first_value(time_s) OVER race AS leader_s
    FROM cars WINDOW race AS (PARTITION BY series_id, year, round ORDER BY laps DESC, time_s ASC NULLS LAST, driver_number)
)
SELECT series_id, year, round, driver_number, position, laps, time_s, leader_laps - laps AS laps_down,
    CASE WHEN leader_laps = laps THEN time_s - leader_s END AS gap_s, best_lap_s, pit_stops
FROM placed
