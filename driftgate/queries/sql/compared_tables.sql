-- The event tables that a running target lists under both its suffixes.
-- uses: run_versions, event_snapshots
SELECT db_name, schema_name, table_name
FROM run_versions
JOIN event_snapshots USING (db_name, schema_name, suffix)
GROUP BY ALL
HAVING count(*) = 2
