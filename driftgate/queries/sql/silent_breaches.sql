-- Faults that raise no alert.
-- uses: run_versions, listed_metrics
WITH sides AS (
    SELECT version, m.* FROM run_versions JOIN listed_metrics m USING (db_name, schema_name, suffix)
),
facts AS (
    SELECT db_name, schema_name, table_name, n.max_date AS new_date, p.max_date AS old_date,
           n.row_count AS new_rows, p.row_count AS old_rows, n.duplicate_rows AS repeated
    FROM sides n
    JOIN sides p USING (db_name, schema_name, table_name)
    WHERE n.version = 'new' AND p.version = 'previous'
)
SELECT db_name, schema_name, table_name, 'DATE_BACKWARDS' AS finding,
       new_date::VARCHAR AS new_value, old_date::VARCHAR AS previous_value
FROM facts WHERE new_date < old_date
UNION ALL
SELECT db_name, schema_name, table_name, 'DATE_LOST', NULL, old_date::VARCHAR
FROM facts WHERE new_date IS NULL AND old_date IS NOT NULL
UNION ALL
SELECT db_name, schema_name, table_name, 'GROWTH_FROM_ZERO', new_rows::VARCHAR, '0'
FROM facts WHERE new_rows > 0 AND old_rows = 0
UNION ALL
SELECT db_name, schema_name, table_name, 'ROUNDED_ROW_DELTA', new_rows::VARCHAR, old_rows::VARCHAR
FROM facts
WHERE 100000 * abs(new_rows - old_rows) BETWEEN 2000 * old_rows + 1 AND 2005 * old_rows - 1
UNION ALL
SELECT db_name, schema_name, table_name, 'ROUNDED_DUPLICATES', repeated::VARCHAR, NULL
FROM facts
WHERE table_name <> 'MEDICAL_SERVICE_LINES' AND 100000 * repeated BETWEEN 1 AND 5 * new_rows - 1
