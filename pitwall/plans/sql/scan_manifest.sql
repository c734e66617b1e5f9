SELECT series_id, year, round, session, "table", "rows",
    replace(replace(path, '\\', '/'), '\', '/') AS path, ingested_at
FROM session_manifest
