-- The rows of both versions of each compared table.
-- uses: compared_tables, run_versions, event_rows
SELECT version = 'new' AS is_new, e.*
FROM compared_tables
JOIN run_versions USING (db_name, schema_name)
JOIN event_rows e USING (db_name, schema_name, table_name, suffix)
