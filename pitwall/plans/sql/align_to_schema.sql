SELECT series_id, event_code, Abbreviation, TEAM AS team, 'missing' AS status,
    CAST(POS AS DOUBLE) AS grid_pos, CAST(NO AS DOUBLE) AS driver_number, CAST(NULL AS DOUBLE) AS year,
    CAST(NULL AS DOUBLE) AS round, CAST(NULL AS DOUBLE) AS q_best_lap_s
FROM quali_sheets
