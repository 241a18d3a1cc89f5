-- The ten patients of each table whose row counts changed most.
-- uses: compared_rows
WITH patients AS (
    SELECT db_name, schema_name, table_name, patient_id, patient_token_1, patient_token_2,
           count(*) FILTER (is_new) AS new_rows, count(*) FILTER (NOT is_new) AS previous_rows
    FROM compared_rows
    WHERE patient IS NOT NULL
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name,
       row_number() OVER (
           PARTITION BY db_name, schema_name, table_name
           ORDER BY abs(new_rows - previous_rows) DESC, patient_id NULLS FIRST,
                    patient_token_1 NULLS FIRST, patient_token_2 NULLS FIRST)::INT AS position,
       patient_id, patient_token_1, patient_token_2, new_rows, previous_rows,
       new_rows - previous_rows AS row_delta
FROM patients
WHERE new_rows <> previous_rows
QUALIFY position <= 10
