-- Duplicates of every listed keyed snapshot, and since when the table has had some.
-- uses: listed_metrics
WITH runs AS (
    SELECT *, count(*) FILTER (duplicate_rows = 0)
                  OVER (PARTITION BY db_name, schema_name, table_name ORDER BY place) AS run
    FROM listed_metrics
    WHERE table_name <> 'MEDICAL_SERVICE_LINES'
)
SELECT db_name, schema_name, table_name, suffix, row_count AS total_rows,
       duplicate_keys, duplicate_rows,
       round(10000 * duplicate_rows / nullif(row_count, 0))::BIGINT / 100 AS duplicate_percentage,
       CASE WHEN duplicate_rows > 0
            THEN arg_min(suffix, place) FILTER (duplicate_rows > 0)
                     OVER (PARTITION BY db_name, schema_name, table_name, run) END AS since_suffix
FROM runs
