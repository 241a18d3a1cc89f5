-- Added records by the calendar months between their business date and their load.
-- uses: compared_rows
WITH added AS (
    SELECT db_name, schema_name, table_name,
           date_diff('month', min(business_date), make_timestamp(epoch_us(min(loaded_at))))::INT
               AS months_late
    FROM compared_rows
    WHERE table_name NOT IN ('MEDICAL_HEADERS', 'MEDICAL_SERVICE_LINES')
    GROUP BY db_name, schema_name, table_name, business_key
    HAVING bool_and(is_new)
),
lags AS (
    SELECT *, count(*) AS added_records FROM added WHERE months_late IS NOT NULL GROUP BY ALL
)
SELECT *, round(10000 * sum(added_records) OVER (own_table ORDER BY months_late)
                / sum(added_records) OVER own_table)::BIGINT / 100 AS cumulative_pct
FROM lags
WINDOW own_table AS (PARTITION BY db_name, schema_name, table_name)
