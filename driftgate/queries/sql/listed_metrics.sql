-- The metrics of each listed event snapshot, empty or not.
-- uses: event_snapshots, snapshot_metrics
SELECT s.*,
       coalesce(row_count, 0) AS row_count,
       coalesce(patient_count, 0) AS patient_count,
       coalesce(duplicate_keys, 0) AS duplicate_keys,
       coalesce(duplicate_rows, 0) AS duplicate_rows,
       min_date, max_date
FROM event_snapshots s
LEFT JOIN snapshot_metrics USING (db_name, schema_name, table_name, suffix)
