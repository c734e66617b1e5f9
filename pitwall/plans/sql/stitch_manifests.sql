SELECT series_id, year, round, session, "table", "rows", path, ingested_at FROM session_manifest
