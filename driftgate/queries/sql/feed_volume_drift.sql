-- Each feed's part in its table's row change.
-- uses: compared_rows
WITH feeds AS (
    SELECT db_name, schema_name, table_name, feed,
           count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (NOT is_new) AS previous_rows,
           max(business_date) FILTER (is_new) AS new_date,
           max(business_date) FILTER (NOT is_new) AS previous_date
    FROM compared_rows
    GROUP BY ALL
),
baselines AS (
    SELECT db_name, schema_name, table_name, count(*) FILTER (NOT is_new) AS baseline
    FROM compared_rows
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name, feed, new_rows, previous_rows,
       round(10000 * (new_rows - previous_rows) / nullif(baseline, 0))::BIGINT / 100
           AS contribution_pct,
       new_date, previous_date, (new_date = previous_date) IS TRUE AS stale
FROM feeds
JOIN baselines USING (db_name, schema_name, table_name)
