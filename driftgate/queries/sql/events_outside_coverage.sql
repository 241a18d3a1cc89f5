-- Events inside and outside their patient's spans of cover.
-- uses: event_rows
WITH spans AS (
    SELECT * FROM reference_rows WHERE table_name IN ('PATIENT_ENROLLMENT', 'PATIENT_INSURANCE')
),
holders AS (
    SELECT db_name, schema_name, suffix, start_date, end_date,
           unnest([json_array(patient_id, NULL, NULL)::VARCHAR,
                   json_array(NULL, patient_token_1, patient_token_2)::VARCHAR]) AS patient
    FROM spans
),
judged AS (
    SELECT db_name, schema_name, table_name, suffix,
           business_date IS NULL
               OR if(by_tokens, patient_token_1 IS NULL OR patient_token_2 IS NULL,
                     patient_id IS NULL) AS unchecked,
           EXISTS (SELECT 1 FROM holders h
                   WHERE h.db_name = e.db_name AND h.schema_name = e.schema_name
                     AND h.suffix = e.suffix AND h.patient = e.patient
                     AND h.start_date <= e.business_date
                     AND coalesce(h.end_date, DATE 'infinity') >= e.business_date) AS covered
    FROM event_rows e
    WHERE table_name <> 'MEDICAL_HEADERS'
)
SELECT db_name, schema_name, table_name, suffix,
       count(*) FILTER (NOT unchecked AND covered) AS covered_rows,
       count(*) FILTER (NOT unchecked AND NOT covered) AS uncovered_rows,
       count(*) FILTER (unchecked) AS unchecked_rows
FROM judged
GROUP BY ALL
