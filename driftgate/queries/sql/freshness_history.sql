-- The date range of every listed dated snapshot, and how it moved.
-- uses: listed_metrics
WITH moves AS (
    SELECT *, (max_date - lag(max_date)
                   OVER (PARTITION BY db_name, schema_name, table_name ORDER BY place))::INT
                  AS advance_days
    FROM listed_metrics
    WHERE table_name <> 'MEDICAL_HEADERS'
),
runs AS (
    SELECT *, count(*) FILTER (advance_days IS DISTINCT FROM 0)
                  OVER (PARTITION BY db_name, schema_name, table_name ORDER BY place) AS run
    FROM moves
)
SELECT db_name, schema_name, table_name, suffix, min_date, max_date,
       (make_timestamp(epoch_us(created_at))::DATE - max_date)::INT AS lag_days,
       advance_days,
       row_number() OVER (PARTITION BY db_name, schema_name, table_name, run
                          ORDER BY place)::INT - 1
           AS stale_streak
FROM runs
