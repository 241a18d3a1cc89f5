-- Rows and patients of both releases by business month.
-- uses: compared_rows
WITH months AS (
    SELECT db_name, schema_name, table_name, date_trunc('month', business_date)::DATE AS month,
           count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (NOT is_new) AS previous_rows,
           count(DISTINCT patient) FILTER (is_new) AS new_patients,
           count(DISTINCT patient) FILTER (NOT is_new) AS previous_patients
    FROM compared_rows
    WHERE table_name <> 'MEDICAL_HEADERS'
    GROUP BY ALL
)
SELECT *, round(10000 * (new_rows - previous_rows) / nullif(previous_rows, 0))::BIGINT / 100
              AS row_delta_pct
FROM months
