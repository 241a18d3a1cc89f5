-- The duplicate check of all profiles, a row per table.
-- uses: check_assignment, profile_snapshots, listed_metrics
SELECT s.profile, db_name, schema_name, table_name, prefix, row_count AS total_rows,
       if(s.profile = 'plaid', nullif(duplicate_rows, 0), duplicate_rows) AS repeated,
       round(10000 * repeated / nullif(row_count, 0))::BIGINT / 100 AS pct
FROM profile_snapshots s
JOIN check_assignment USING (db_name, schema_name)
JOIN listed_metrics USING (db_name, schema_name, table_name, suffix)
WHERE check_name = 'duplicates' AND error IS NULL AND prefix IS NOT NULL AND version = 'new'
