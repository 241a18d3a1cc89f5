-- The business keys that repeat within a snapshot.
-- uses: event_rows
SELECT db_name, schema_name, table_name, suffix,
       event_id, patient_id, patient_token_1, patient_token_2, count(*) AS dup_count
FROM event_rows
WHERE table_name <> 'MEDICAL_SERVICE_LINES'
GROUP BY ALL
HAVING count(*) > 1
