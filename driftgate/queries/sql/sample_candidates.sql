-- The new business keys of each feed, from which the sample for review is drawn.
-- uses: compared_rows
SELECT DISTINCT db_name, schema_name, table_name, feed,
                event_id, patient_id, patient_token_1, patient_token_2
FROM compared_rows
WHERE table_name <> 'MEDICAL_SERVICE_LINES'
QUALIFY bool_and(is_new) OVER (PARTITION BY db_name, schema_name, table_name, business_key)
