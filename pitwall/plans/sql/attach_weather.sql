WITH samples AS (SELECT DISTINCT * FROM weather_samples),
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
    FROM samples WHERE session IN ('R', 'Q') GROUP BY series_id, year, round),
events AS (SELECT DISTINCT series_id, year, round FROM session_results WHERE session = 'R')
SELECT e.series_id, e.year, e.round, wx_r_wx_samples, wx_r_wx_span_s, wx_r_rain_rate, wx_r_rain_any, wx_r_air_temp_mean, wx_r_air_temp_std, wx_r_air_temp_min, wx_r_air_temp_max, wx_r_track_temp_mean, wx_r_track_temp_std, wx_r_track_temp_min, wx_r_track_temp_max, wx_r_humidity_mean, wx_r_humidity_std, wx_r_humidity_min, wx_r_humidity_max, wx_r_pressure_mean, wx_r_pressure_std, wx_r_pressure_min, wx_r_pressure_max, wx_r_wind_speed_mean, wx_r_wind_speed_std, wx_r_wind_speed_min, wx_r_wind_speed_max, wx_r_wind_dir_x_mean, wx_r_wind_dir_y_mean, wx_r_wind_dir_deg_mean, wx_q_wx_samples, wx_q_wx_span_s, wx_q_rain_rate, wx_q_rain_any, wx_q_air_temp_mean, wx_q_air_temp_std, wx_q_air_temp_min, wx_q_air_temp_max, wx_q_track_temp_mean, wx_q_track_temp_std, wx_q_track_temp_min, wx_q_track_temp_max, wx_q_humidity_mean, wx_q_humidity_std, wx_q_humidity_min, wx_q_humidity_max, wx_q_pressure_mean, wx_q_pressure_std, wx_q_pressure_min, wx_q_pressure_max, wx_q_wind_speed_mean, wx_q_wind_speed_std, wx_q_wind_speed_min, wx_q_wind_speed_max, wx_q_wind_dir_x_mean, wx_q_wind_dir_y_mean, wx_q_wind_dir_deg_mean
FROM events e LEFT JOIN wide USING (series_id, year, round)
