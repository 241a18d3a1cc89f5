-- The row that is kept for each business key of the releases under review.
-- uses: run_versions, event_rows
SELECT db_name, schema_name, table_name, event_id, patient_id, patient_token_1, patient_token_2,
       loaded_at, paid_cents, count(*) OVER own_key - 1 AS removed_rows
FROM event_rows
JOIN run_versions USING (db_name, schema_name, suffix)
WHERE version = 'new' AND table_name <> 'MEDICAL_SERVICE_LINES'
WINDOW own_key AS (PARTITION BY db_name, schema_name, table_name, business_key)
QUALIFY row_number() OVER (
    own_key ORDER BY loaded_at DESC NULLS LAST, paid_cents DESC NULLS LAST) = 1
