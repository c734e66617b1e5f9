WITH samples AS (SELECT DISTINCT * FROM weather_samples),
s AS (SELECT series_id, year, round, session,
        count(1) AS wx_samples,
        max((CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END)) - min((CASE WHEN regexp_matches(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$') THEN TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 1) AS DOUBLE) * 86400.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 2) AS DOUBLE) * 3600.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 3) AS DOUBLE) * 60.0 + TRY_CAST(regexp_extract(regexp_replace(CAST(Time AS VARCHAR), '^\s+|\s+$', '', 'g'), '^(-?\d+) days \+?(\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$', 4) AS DOUBLE) END)) AS wx_span_s,
        avg(CAST(coalesce(lower(regexp_replace(CAST(Rainfall AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS DOUBLE)) AS rain_rate,
        bool_or(coalesce(lower(regexp_replace(CAST(Rainfall AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false)) AS rain_any,
        avg(AirTemp) AS air_temp_mean,
        coalesce(stddev_samp(AirTemp), 0.0) AS air_temp_std,
        min(AirTemp) AS air_temp_min,
        max(AirTemp) AS air_temp_max,
        avg(TrackTemp) AS track_temp_mean,
        coalesce(stddev_samp(TrackTemp), 0.0) AS track_temp_std,
        min(TrackTemp) AS track_temp_min,
        max(TrackTemp) AS track_temp_max,
        avg(Humidity) AS humidity_mean,
        coalesce(stddev_samp(Humidity), 0.0) AS humidity_std,
        min(Humidity) AS humidity_min,
        max(Humidity) AS humidity_max,
        avg(Pressure) AS pressure_mean,
        coalesce(stddev_samp(Pressure), 0.0) AS pressure_std,
        min(Pressure) AS pressure_min,
        max(Pressure) AS pressure_max,
        avg(WindSpeed) AS wind_speed_mean,
        coalesce(stddev_samp(WindSpeed), 0.0) AS wind_speed_std,
        min(WindSpeed) AS wind_speed_min,
        max(WindSpeed) AS wind_speed_max,
        avg(cos(radians(WindDirection))) AS wind_dir_x_mean,
        avg(sin(radians(WindDirection))) AS wind_dir_y_mean,
        CASE WHEN avg(cos(radians(WindDirection))) IS NOT NULL THEN ((degrees(atan2(avg(sin(radians(WindDirection))), avg(cos(radians(WindDirection))))) + 360.0) % 360.0 + 360.0) % 360.0 END AS wind_dir_deg_mean
    FROM samples GROUP BY series_id, year, round, session)
SELECT series_id, year, round, session, air_temp_mean, air_temp_std, air_temp_min, air_temp_max, track_temp_mean, track_temp_std, track_temp_min, track_temp_max, humidity_mean, humidity_std, humidity_min, humidity_max, pressure_mean, pressure_std, pressure_min, pressure_max, wind_speed_mean, wind_speed_std, wind_speed_min, wind_speed_max FROM s
