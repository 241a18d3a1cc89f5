-- The rows that a line through the earlier releases predicts for the newest.
-- uses: listed_metrics, log_entries
WITH points AS (
    SELECT *, make_timestamp(epoch_us(created_at))::DATE - DATE '2025-01-01' AS day
    FROM listed_metrics
),
lines AS (
    SELECT db_name, schema_name, table_name, count(*) AS training_points,
           regr_slope(row_count, day) AS slope, regr_intercept(row_count, day) AS intercept
    FROM points
    ANTI JOIN (SELECT * FROM log_entries WHERE status = 'REJECTED') USING (db_name, suffix)
    WHERE NOT is_last
    GROUP BY ALL
    HAVING count(DISTINCT day) > 1
)
SELECT db_name, schema_name, table_name, suffix, row_count, training_points,
       if(abs(slope) < 0.000001, 0, slope) AS rows_per_day,
       if(abs(intercept + slope * day) < 0.000001, 0, intercept + slope * day) AS expected_rows
FROM points
JOIN lines USING (db_name, schema_name, table_name)
WHERE is_last
