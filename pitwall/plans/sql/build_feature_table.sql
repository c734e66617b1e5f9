WITH race AS (SELECT DISTINCT * FROM session_results WHERE session = 'R'),
timed AS (SELECT *, (CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS race_time_s FROM race),
std AS (
    SELECT series_id, year, round, Abbreviation,
        (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS driver_number,
        TeamId AS team,
        GridPosition AS grid_pos,
        (CASE WHEN regexp_matches(regexp_replace(CAST(ClassifiedPosition AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(ClassifiedPosition AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS finish_pos,
        GridPosition - (CASE WHEN regexp_matches(regexp_replace(CAST(ClassifiedPosition AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(ClassifiedPosition AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS pos_gain,
        Status AS status, Points AS points, Laps AS laps_completed,
        race_time_s - min(race_time_s) OVER (PARTITION BY series_id, year, round) AS race_gap_s
    FROM timed
),
laps_d_r AS (
    SELECT DISTINCT * FROM lap_times WHERE session = 'R'
),
has_r AS (
    SELECT series_id, year, round, session, bool_or(Driver IS NOT NULL) AS has_driver FROM laps_d_r GROUP BY series_id, year, round, session
),
lookup_r AS (
    SELECT DISTINCT series_id, year, round, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS car, Abbreviation
    FROM session_results
    WHERE session = 'R' AND Abbreviation IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) IS NOT NULL
),
hl_r AS (
    SELECT l.*, CASE WHEN h.has_driver THEN l.Driver ELSE k.Abbreviation END AS Abbreviation,
           (CASE WHEN regexp_matches(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS lap_time_s, coalesce(lower(regexp_replace(CAST(l.Deleted AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS is_deleted
    FROM laps_d_r l
    JOIN has_r h USING (series_id, year, round, session)
    LEFT JOIN lookup_r k
      ON NOT h.has_driver AND k.series_id = l.series_id AND k.year = l.year AND k.round = l.round
     AND k.car = (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END)
),
fenced_r AS (
    SELECT *,
        count(lap_time_s) OVER w AS n_timed,
        quantile_cont(lap_time_s, 0.25) OVER w AS q1,
        quantile_cont(lap_time_s, 0.75) OVER w AS q3
    FROM hl_r WHERE Abbreviation IS NOT NULL
    WINDOW w AS (PARTITION BY series_id, year, round, session, Abbreviation)
),
bounds_r AS (
    SELECT *,
        CASE WHEN n_timed >= 3 THEN greatest(40.0, q1 - 1.5 * (q3 - q1)) ELSE 40.0 END AS fence_lo,
        CASE WHEN n_timed >= 3 THEN least(240.0, q3 + 1.5 * (q3 - q1)) ELSE 240.0 END AS fence_hi
    FROM fenced_r
),
valid_r AS (
    SELECT * FROM bounds_r WHERE NOT is_deleted AND lap_time_s >= fence_lo AND lap_time_s <= fence_hi
),
agg_r AS (
    SELECT series_id, year, round, session, Abbreviation,
        count(LapNumber) AS race_laps,
        avg((CASE WHEN regexp_matches(regexp_replace(CAST(Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector1Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END)) AS avg_sector1_s,
        avg((CASE WHEN regexp_matches(regexp_replace(CAST(Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector2Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END)) AS avg_sector2_s,
        avg((CASE WHEN regexp_matches(regexp_replace(CAST(Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Sector3Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END)) AS avg_sector3_s,
        max(SpeedST) AS race_max_speed_st,
        max(SpeedFL) AS race_max_speed_fl,
        max(SpeedI1) AS race_max_speed_i1,
        max(SpeedI2) AS race_max_speed_i2,
        min(lap_time_s) AS race_best_lap_s,
        median(lap_time_s) AS race_median_pace_s,
        CASE WHEN count(lap_time_s) = 1 THEN 0.0 ELSE stddev_samp(lap_time_s) END AS race_pace_std_s,
        quantile_cont(lap_time_s, 0.95) AS race_p95_s,
        list_sum(list_slice(list_sort(list(lap_time_s)), 1, 3)) / least(3, count(lap_time_s)) AS race_top3_mean_s,
        count(DISTINCT Stint) AS stints, greatest(count(DISTINCT Stint), 1) - 1 AS pit_stop_count,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'SOFT') END AS laps_SOFT,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'MEDIUM') END AS laps_MEDIUM,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'HARD') END AS laps_HARD,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'INTERMEDIATE') END AS laps_INTERMEDIATE,
        CASE WHEN count(Compound) > 0 THEN count_if(Compound = 'WET') END AS laps_WET
    FROM valid_r GROUP BY ALL
),
fl_r AS (
    SELECT series_id, year, round, session, Abbreviation,
        max(CASE WHEN rn_first = 1 THEN Compound END) AS first_compound,
        max(CASE WHEN rn_last = 1 THEN Compound END) AS last_compound
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY series_id, year, round, session, Abbreviation
                               ORDER BY LapNumber IS NULL, LapNumber, Compound) AS rn_first,
            row_number() OVER (PARTITION BY series_id, year, round, session, Abbreviation
                               ORDER BY LapNumber IS NULL DESC, LapNumber DESC, Compound DESC) AS rn_last
        FROM valid_r WHERE Compound IS NOT NULL
    ) GROUP BY ALL
),
race_r AS (
    SELECT a.*, f.first_compound, f.last_compound FROM agg_r a LEFT JOIN fl_r f USING (series_id, year, round, session, Abbreviation)
),
laps_d_q AS (
    SELECT DISTINCT * FROM lap_times WHERE session = 'Q'
),
has_q AS (
    SELECT series_id, year, round, session, bool_or(Driver IS NOT NULL) AS has_driver FROM laps_d_q GROUP BY series_id, year, round, session
),
lookup_q AS (
    SELECT DISTINCT series_id, year, round, (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) AS car, Abbreviation
    FROM session_results
    WHERE session = 'R' AND Abbreviation IS NOT NULL AND (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END) IS NOT NULL
),
hl_q AS (
    SELECT l.*, CASE WHEN h.has_driver THEN l.Driver ELSE k.Abbreviation END AS Abbreviation,
           (CASE WHEN regexp_matches(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(l.LapTime AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) AS lap_time_s, coalesce(lower(regexp_replace(CAST(l.Deleted AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS is_deleted
    FROM laps_d_q l
    JOIN has_q h USING (series_id, year, round, session)
    LEFT JOIN lookup_q k
      ON NOT h.has_driver AND k.series_id = l.series_id AND k.year = l.year AND k.round = l.round
     AND k.car = (CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) = floor((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END)) THEN CAST((CASE WHEN regexp_matches(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g'), '^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$') THEN TRY_CAST(regexp_replace(CAST(l.DriverNumber AS VARCHAR), '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS INTEGER) END)
),
valid_q AS (
    SELECT *, lap_time_s = min(lap_time_s) OVER (PARTITION BY series_id, year, round, session, Abbreviation) AS is_best
    FROM hl_q WHERE Abbreviation IS NOT NULL AND NOT is_deleted AND lap_time_s BETWEEN 30 AND 200
),
agg_q AS (
    SELECT series_id, year, round, session, Abbreviation,
        count(*) AS q_laps,
        avg(CAST(coalesce(lower(regexp_replace(CAST(IsPersonalBest AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS DOUBLE)) AS q_pb_rate,
        max(SpeedST) AS q_max_speed_st,
        max(SpeedFL) AS q_max_speed_fl,
        max(SpeedI1) AS q_max_speed_i1,
        max(SpeedI2) AS q_max_speed_i2,
        count(DISTINCT Compound) AS q_compounds_used,
        min(lap_time_s) AS q_best_lap_s,
        median(lap_time_s) AS q_median_pace_s,
        CASE WHEN count(lap_time_s) = 1 THEN 0.0 ELSE stddev_samp(lap_time_s) END AS q_pace_std_s,
        quantile_cont(lap_time_s, 0.95) AS q_p95_s,
        list_sum(list_slice(list_sort(list(lap_time_s)), 1, 3)) / least(3, count(lap_time_s)) AS q_top3_mean_s
    FROM valid_q GROUP BY ALL
),
best_c_q AS (
    SELECT series_id, year, round, session, Abbreviation, Compound AS q_best_compound
    FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, year, round, session, Abbreviation
                                     ORDER BY LapNumber, Compound) AS rn
        FROM valid_q WHERE is_best AND Compound IS NOT NULL
    ) WHERE rn = 1
),
quali_q AS (
    SELECT a.*, b.q_best_compound FROM agg_q a LEFT JOIN best_c_q b USING (series_id, year, round, session, Abbreviation)
),
samples AS (SELECT DISTINCT * FROM weather_samples),
wide AS (SELECT series_id, year, round,
        CASE WHEN count(CASE WHEN session = 'R' THEN 1 END) > 0 THEN count(CASE WHEN session = 'R' THEN 1 END) END AS wx_r_wx_samples,
        max(CASE WHEN session = 'R' THEN (CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) END) - min(CASE WHEN session = 'R' THEN (CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) END) AS wx_r_wx_span_s,
        avg(CAST(CASE WHEN session = 'R' THEN coalesce(lower(regexp_replace(CAST(Rainfall AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) END AS DOUBLE)) AS wx_r_rain_rate,
        bool_or(CASE WHEN session = 'R' THEN coalesce(lower(regexp_replace(CAST(Rainfall AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) END) AS wx_r_rain_any,
        avg(CASE WHEN session = 'R' THEN AirTemp END) AS wx_r_air_temp_mean,
        CASE WHEN count(CASE WHEN session = 'R' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'R' THEN AirTemp END), 0.0) END AS wx_r_air_temp_std,
        min(CASE WHEN session = 'R' THEN AirTemp END) AS wx_r_air_temp_min,
        max(CASE WHEN session = 'R' THEN AirTemp END) AS wx_r_air_temp_max,
        avg(CASE WHEN session = 'R' THEN TrackTemp END) AS wx_r_track_temp_mean,
        CASE WHEN count(CASE WHEN session = 'R' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'R' THEN TrackTemp END), 0.0) END AS wx_r_track_temp_std,
        min(CASE WHEN session = 'R' THEN TrackTemp END) AS wx_r_track_temp_min,
        max(CASE WHEN session = 'R' THEN TrackTemp END) AS wx_r_track_temp_max,
        avg(CASE WHEN session = 'R' THEN Humidity END) AS wx_r_humidity_mean,
        CASE WHEN count(CASE WHEN session = 'R' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'R' THEN Humidity END), 0.0) END AS wx_r_humidity_std,
        min(CASE WHEN session = 'R' THEN Humidity END) AS wx_r_humidity_min,
        max(CASE WHEN session = 'R' THEN Humidity END) AS wx_r_humidity_max,
        avg(CASE WHEN session = 'R' THEN Pressure END) AS wx_r_pressure_mean,
        CASE WHEN count(CASE WHEN session = 'R' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'R' THEN Pressure END), 0.0) END AS wx_r_pressure_std,
        min(CASE WHEN session = 'R' THEN Pressure END) AS wx_r_pressure_min,
        max(CASE WHEN session = 'R' THEN Pressure END) AS wx_r_pressure_max,
        avg(CASE WHEN session = 'R' THEN WindSpeed END) AS wx_r_wind_speed_mean,
        CASE WHEN count(CASE WHEN session = 'R' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'R' THEN WindSpeed END), 0.0) END AS wx_r_wind_speed_std,
        min(CASE WHEN session = 'R' THEN WindSpeed END) AS wx_r_wind_speed_min,
        max(CASE WHEN session = 'R' THEN WindSpeed END) AS wx_r_wind_speed_max,
        avg(cos(radians(CASE WHEN session = 'R' THEN WindDirection END))) AS wx_r_wind_dir_x_mean,
        avg(sin(radians(CASE WHEN session = 'R' THEN WindDirection END))) AS wx_r_wind_dir_y_mean,
        CASE WHEN avg(cos(radians(CASE WHEN session = 'R' THEN WindDirection END))) IS NOT NULL THEN ((degrees(atan2(avg(sin(radians(CASE WHEN session = 'R' THEN WindDirection END))), avg(cos(radians(CASE WHEN session = 'R' THEN WindDirection END))))) + 360.0) % 360.0 + 360.0) % 360.0 END AS wx_r_wind_dir_deg_mean,
        CASE WHEN count(CASE WHEN session = 'Q' THEN 1 END) > 0 THEN count(CASE WHEN session = 'Q' THEN 1 END) END AS wx_q_wx_samples,
        max(CASE WHEN session = 'Q' THEN (CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) END) - min(CASE WHEN session = 'Q' THEN (CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END) END) AS wx_q_wx_span_s,
        avg(CAST(CASE WHEN session = 'Q' THEN coalesce(lower(regexp_replace(CAST(Rainfall AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) END AS DOUBLE)) AS wx_q_rain_rate,
        bool_or(CASE WHEN session = 'Q' THEN coalesce(lower(regexp_replace(CAST(Rainfall AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) END) AS wx_q_rain_any,
        avg(CASE WHEN session = 'Q' THEN AirTemp END) AS wx_q_air_temp_mean,
        CASE WHEN count(CASE WHEN session = 'Q' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'Q' THEN AirTemp END), 0.0) END AS wx_q_air_temp_std,
        min(CASE WHEN session = 'Q' THEN AirTemp END) AS wx_q_air_temp_min,
        max(CASE WHEN session = 'Q' THEN AirTemp END) AS wx_q_air_temp_max,
        avg(CASE WHEN session = 'Q' THEN TrackTemp END) AS wx_q_track_temp_mean,
        CASE WHEN count(CASE WHEN session = 'Q' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'Q' THEN TrackTemp END), 0.0) END AS wx_q_track_temp_std,
        min(CASE WHEN session = 'Q' THEN TrackTemp END) AS wx_q_track_temp_min,
        max(CASE WHEN session = 'Q' THEN TrackTemp END) AS wx_q_track_temp_max,
        avg(CASE WHEN session = 'Q' THEN Humidity END) AS wx_q_humidity_mean,
        CASE WHEN count(CASE WHEN session = 'Q' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'Q' THEN Humidity END), 0.0) END AS wx_q_humidity_std,
        min(CASE WHEN session = 'Q' THEN Humidity END) AS wx_q_humidity_min,
        max(CASE WHEN session = 'Q' THEN Humidity END) AS wx_q_humidity_max,
        avg(CASE WHEN session = 'Q' THEN Pressure END) AS wx_q_pressure_mean,
        CASE WHEN count(CASE WHEN session = 'Q' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'Q' THEN Pressure END), 0.0) END AS wx_q_pressure_std,
        min(CASE WHEN session = 'Q' THEN Pressure END) AS wx_q_pressure_min,
        max(CASE WHEN session = 'Q' THEN Pressure END) AS wx_q_pressure_max,
        avg(CASE WHEN session = 'Q' THEN WindSpeed END) AS wx_q_wind_speed_mean,
        CASE WHEN count(CASE WHEN session = 'Q' THEN 1 END) > 0 THEN coalesce(stddev_samp(CASE WHEN session = 'Q' THEN WindSpeed END), 0.0) END AS wx_q_wind_speed_std,
        min(CASE WHEN session = 'Q' THEN WindSpeed END) AS wx_q_wind_speed_min,
        max(CASE WHEN session = 'Q' THEN WindSpeed END) AS wx_q_wind_speed_max,
        avg(cos(radians(CASE WHEN session = 'Q' THEN WindDirection END))) AS wx_q_wind_dir_x_mean,
        avg(sin(radians(CASE WHEN session = 'Q' THEN WindDirection END))) AS wx_q_wind_dir_y_mean,
        CASE WHEN avg(cos(radians(CASE WHEN session = 'Q' THEN WindDirection END))) IS NOT NULL THEN ((degrees(atan2(avg(sin(radians(CASE WHEN session = 'Q' THEN WindDirection END))), avg(cos(radians(CASE WHEN session = 'Q' THEN WindDirection END))))) + 360.0) % 360.0 + 360.0) % 360.0 END AS wx_q_wind_dir_deg_mean
    FROM samples WHERE session IN ('R', 'Q') GROUP BY series_id, year, round)
SELECT CAST(s.year AS VARCHAR) || '_' || CAST(s.round AS VARCHAR) AS event_code, s.series_id, s.year, s.round,
    s.Abbreviation, s.driver_number, s.team, s.grid_pos, s.finish_pos, s.pos_gain, s.status, s.points,
    s.laps_completed, s.race_gap_s,
    r.race_laps, r.race_best_lap_s, r.race_median_pace_s, r.race_pace_std_s, r.race_p95_s, r.race_top3_mean_s, r.stints, r.pit_stop_count, r.first_compound, r.last_compound, r.laps_SOFT, r.laps_MEDIUM, r.laps_HARD, r.laps_INTERMEDIATE, r.laps_WET, r.avg_sector1_s, r.avg_sector2_s, r.avg_sector3_s, r.race_max_speed_st, r.race_max_speed_fl, r.race_max_speed_i1, r.race_max_speed_i2,
    q.q_laps, q.q_best_lap_s, q.q_top3_mean_s, q.q_median_pace_s, q.q_pace_std_s, q.q_p95_s, q.q_pb_rate, q.q_max_speed_st, q.q_max_speed_fl, q.q_max_speed_i1, q.q_max_speed_i2, q.q_compounds_used, q.q_best_compound,
    w.wx_r_wx_samples, w.wx_r_wx_span_s, w.wx_r_rain_rate, w.wx_r_rain_any, w.wx_r_air_temp_mean, w.wx_r_air_temp_std, w.wx_r_air_temp_min, w.wx_r_air_temp_max, w.wx_r_track_temp_mean, w.wx_r_track_temp_std, w.wx_r_track_temp_min, w.wx_r_track_temp_max, w.wx_r_humidity_mean, w.wx_r_humidity_std, w.wx_r_humidity_min, w.wx_r_humidity_max, w.wx_r_pressure_mean, w.wx_r_pressure_std, w.wx_r_pressure_min, w.wx_r_pressure_max, w.wx_r_wind_speed_mean, w.wx_r_wind_speed_std, w.wx_r_wind_speed_min, w.wx_r_wind_speed_max, w.wx_r_wind_dir_x_mean, w.wx_r_wind_dir_y_mean, w.wx_r_wind_dir_deg_mean, w.wx_q_wx_samples, w.wx_q_wx_span_s, w.wx_q_rain_rate, w.wx_q_rain_any, w.wx_q_air_temp_mean, w.wx_q_air_temp_std, w.wx_q_air_temp_min, w.wx_q_air_temp_max, w.wx_q_track_temp_mean, w.wx_q_track_temp_std, w.wx_q_track_temp_min, w.wx_q_track_temp_max, w.wx_q_humidity_mean, w.wx_q_humidity_std, w.wx_q_humidity_min, w.wx_q_humidity_max, w.wx_q_pressure_mean, w.wx_q_pressure_std, w.wx_q_pressure_min, w.wx_q_pressure_max, w.wx_q_wind_speed_mean, w.wx_q_wind_speed_std, w.wx_q_wind_speed_min, w.wx_q_wind_speed_max, w.wx_q_wind_dir_x_mean, w.wx_q_wind_dir_y_mean, w.wx_q_wind_dir_deg_mean
FROM std s
LEFT JOIN race_r r ON r.series_id = s.series_id AND r.year = s.year AND r.round = s.round AND r.Abbreviation = s.Abbreviation
LEFT JOIN quali_q q ON q.series_id = s.series_id AND q.year = s.year AND q.round = s.round AND q.Abbreviation = s.Abbreviation
LEFT JOIN wide w ON w.series_id = s.series_id AND w.year = s.year AND w.round = s.round
