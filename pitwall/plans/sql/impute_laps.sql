WITH d AS (
    SELECT DISTINCT series_id, year, round, session, DriverNumber, Time, LapTime, Sector1Time, Sector2Time, Sector3Time, LapStartTime, LapNumber, Stint, TyreLife, Position, SpeedI1, SpeedI2, SpeedFL, SpeedST FROM lap_times
),
lookup AS (
    SELECT DISTINCT series_id, year, round, session, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS car, Abbreviation
    FROM session_results WHERE Abbreviation IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) IS NOT NULL
),
p AS (
    SELECT d.series_id, d.year, d.round, d.session, d.DriverNumber, k.Abbreviation,
        (CASE WHEN regexp_matches(regexp_replace(CAST(d.Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(d.Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS time_s, (CASE WHEN regexp_matches(regexp_replace(CAST(d.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS lap_time_s, (CASE WHEN regexp_matches(regexp_replace(CAST(d.Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS sector1_s, (CASE WHEN regexp_matches(regexp_replace(CAST(d.Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS sector2_s, (CASE WHEN regexp_matches(regexp_replace(CAST(d.Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS sector3_s, (CASE WHEN regexp_matches(regexp_replace(CAST(d.LapStartTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapStartTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapStartTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapStartTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(d.LapStartTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS lap_start_s,
        CAST(d.LapNumber AS DOUBLE) AS LapNumber, CAST(d.Stint AS DOUBLE) AS Stint, CAST(d.TyreLife AS DOUBLE) AS TyreLife, CAST(d.Position AS DOUBLE) AS Position, CAST(d.SpeedI1 AS DOUBLE) AS SpeedI1, CAST(d.SpeedI2 AS DOUBLE) AS SpeedI2, CAST(d.SpeedFL AS DOUBLE) AS SpeedFL, CAST(d.SpeedST AS DOUBLE) AS SpeedST
    FROM d LEFT JOIN lookup k
      ON k.series_id = d.series_id AND k.year = d.year AND k.round = d.round AND k.session = d.session
     AND k.car = (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(d.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(d.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(d.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(d.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(d.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(d.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END)
)
SELECT series_id, year, round, session, DriverNumber, Abbreviation,
    coalesce(time_s, median(time_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(time_s) OVER (PARTITION BY series_id, year, round, session)) AS time_s,
    coalesce(lap_time_s, median(lap_time_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(lap_time_s) OVER (PARTITION BY series_id, year, round, session)) AS lap_time_s,
    coalesce(sector1_s, median(sector1_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(sector1_s) OVER (PARTITION BY series_id, year, round, session)) AS sector1_s,
    coalesce(sector2_s, median(sector2_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(sector2_s) OVER (PARTITION BY series_id, year, round, session)) AS sector2_s,
    coalesce(sector3_s, median(sector3_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(sector3_s) OVER (PARTITION BY series_id, year, round, session)) AS sector3_s,
    coalesce(lap_start_s, median(lap_start_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(lap_start_s) OVER (PARTITION BY series_id, year, round, session)) AS lap_start_s,
    coalesce(LapNumber, median(LapNumber) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(LapNumber) OVER (PARTITION BY series_id, year, round, session)) AS LapNumber,
    coalesce(Stint, median(Stint) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(Stint) OVER (PARTITION BY series_id, year, round, session)) AS Stint,
    coalesce(TyreLife, median(TyreLife) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(TyreLife) OVER (PARTITION BY series_id, year, round, session)) AS TyreLife,
    coalesce(Position, median(Position) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(Position) OVER (PARTITION BY series_id, year, round, session)) AS Position,
    coalesce(SpeedI1, median(SpeedI1) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(SpeedI1) OVER (PARTITION BY series_id, year, round, session)) AS SpeedI1,
    coalesce(SpeedI2, median(SpeedI2) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(SpeedI2) OVER (PARTITION BY series_id, year, round, session)) AS SpeedI2,
    coalesce(SpeedFL, median(SpeedFL) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(SpeedFL) OVER (PARTITION BY series_id, year, round, session)) AS SpeedFL,
    coalesce(SpeedST, median(SpeedST) OVER (PARTITION BY series_id, year, round, session, Abbreviation), median(SpeedST) OVER (PARTITION BY series_id, year, round, session)) AS SpeedST
FROM p
