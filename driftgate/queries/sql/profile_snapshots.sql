-- Both versions of each table in a running target's profile; column_names is null if unlisted.
-- uses: run_versions, profile_tables, catalog_snapshots
SELECT v.*, t.* EXCLUDE (profile), c.column_names
FROM run_versions v
JOIN profile_tables t USING (profile)
LEFT JOIN catalog_snapshots c USING (db_name, schema_name, table_name, suffix)
