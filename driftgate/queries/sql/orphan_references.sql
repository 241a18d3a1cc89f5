-- Patients and providers that the rosters of their release lack.
-- uses: event_rows
WITH patients AS (
    SELECT DISTINCT db_name, schema_name, suffix, true AS known_patient,
           if(table_name = 'PATIENT_SUMMARIES', json_array(NULL, patient_token_1, patient_token_2),
              json_array(patient_id, NULL, NULL))::VARCHAR AS patient
    FROM reference_rows
    WHERE table_name = 'PATIENT_SUMMARIES'
       OR (table_name = 'PATIENT_DEMOGRAPHICS' AND patient_id IS NOT NULL)
),
providers AS (
    SELECT DISTINCT db_name, schema_name, suffix, provider_id, true AS known_provider
    FROM reference_rows
    WHERE table_name IN ('PROVIDERS', 'PROVIDER_SUMMARIES')
)
SELECT db_name, schema_name, table_name, suffix, count(*) AS total_rows,
       count(DISTINCT patient) FILTER (known_patient IS NULL) AS orphan_patients,
       count(patient) FILTER (known_patient IS NULL) AS orphan_patient_rows,
       count(DISTINCT provider_id) FILTER (known_provider IS NULL) AS orphan_providers,
       count(provider_id) FILTER (known_provider IS NULL) AS orphan_provider_rows
FROM event_rows
LEFT JOIN patients USING (db_name, schema_name, suffix, patient)
LEFT JOIN providers USING (db_name, schema_name, suffix, provider_id)
GROUP BY ALL
