-- The duplicate rate of each header snapshot once it has loaded.
-- uses: snapshot_metrics
SELECT db_name, schema_name, suffix, row_count AS total_rows, duplicate_keys, duplicate_rows,
       round(10000 * duplicate_rows / nullif(row_count, 0))::BIGINT / 100 AS duplicate_percentage,
       duplicate_percentage > 0 AS alert
FROM snapshot_metrics
WHERE table_name = 'MEDICAL_HEADERS'
