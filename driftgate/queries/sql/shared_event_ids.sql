-- Event ids that a snapshot gives to several identified patients.
-- uses: event_rows
SELECT db_name, schema_name, table_name, suffix, event_id,
       count(DISTINCT patient) AS patients, count(*) AS row_count
FROM event_rows
WHERE table_name <> 'MEDICAL_SERVICE_LINES' AND event_id IS NOT NULL
  AND if(by_tokens, '0000000000000000' NOT IN (patient_token_1, patient_token_2),
         patient_id <> 9999999999)
GROUP BY ALL
HAVING count(DISTINCT patient) > 1
