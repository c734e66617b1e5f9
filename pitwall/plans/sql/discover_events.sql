SELECT DISTINCT series_id, year, round, CAST(year AS VARCHAR) || '_' || CAST(round AS VARCHAR) AS event_code
FROM session_manifest WHERE session = 'R' AND "table" = 'results'
ORDER BY year, round, series_id
