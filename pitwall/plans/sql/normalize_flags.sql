SELECT series_id, year, round, session, DriverNumber, LapNumber,
    coalesce(lower(regexp_replace(CAST(IsPersonalBest AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS is_personal_best, coalesce(lower(regexp_replace(CAST(FreshTyre AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS fresh_tyre, coalesce(lower(regexp_replace(CAST(Deleted AS VARCHAR), '^\s+|\s+$', '', 'g')) IN ('true', '1', 't', 'yes', 'y'), false) AS deleted
FROM lap_times
