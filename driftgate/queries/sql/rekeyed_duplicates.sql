-- Claims that a snapshot holds under several ids.
-- uses: event_rows
WITH claims AS (
    SELECT * REPLACE (
        upper(regexp_replace(code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS code)
    FROM event_rows
    WHERE table_name NOT IN ('MEDICAL_HEADERS', 'MEDICAL_SERVICE_LINES')
)
SELECT db_name, schema_name, table_name, suffix, patient_id, patient_token_1, patient_token_2,
       business_date, provider_id, code,
       count(DISTINCT event_id) AS event_ids, min(event_id) AS first_event_id, count(*) AS row_count
FROM claims
WHERE event_id IS NOT NULL AND business_date IS NOT NULL AND provider_id IS NOT NULL AND code <> ''
  AND if(by_tokens, '0000000000000000' NOT IN (patient_token_1, patient_token_2),
         patient_id <> 9999999999)
GROUP BY ALL
HAVING count(DISTINCT event_id) > 1
