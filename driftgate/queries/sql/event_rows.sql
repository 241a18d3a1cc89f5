-- The rows of the seven event tables in one shape. `content` is all but key, suffix and load time.
WITH stacked AS (
    SELECT 'MEDICAL_EVENTS' AS table_name, medical_event_id AS event_id,
           service_date AS business_date, * FROM medical_events
    UNION ALL BY NAME
    SELECT 'PHARMACY_EVENTS' AS table_name, pharmacy_event_id AS event_id,
           fill_date AS business_date, * FROM pharmacy_events
    UNION ALL BY NAME
    SELECT 'INPATIENT_EVENTS' AS table_name, utilization_id AS event_id,
           coalesce(claim_through_date, discharge_date, claim_from_date, admit_date)
               AS business_date, * FROM inpatient_events
    UNION ALL BY NAME
    SELECT 'NON_INPATIENT_EVENTS' AS table_name, utilization_id AS event_id,
           service_date AS business_date, * FROM non_inpatient_events
    UNION ALL BY NAME
    SELECT 'MEDICAL_HEADERS' AS table_name, encounter_key AS event_id, * FROM medical_headers
    UNION ALL BY NAME
    SELECT 'MEDICAL_SERVICE_LINES' AS table_name, encounter_key AS event_id,
           coalesce(service_to, service_from, date_of_service) AS business_date, *
    FROM medical_service_lines
    UNION ALL BY NAME
    SELECT 'PHARMACY' AS table_name, claim_id AS event_id, fill_date AS business_date, *
    FROM pharmacy
)
SELECT *,
       table_name IN ('MEDICAL_HEADERS', 'MEDICAL_SERVICE_LINES', 'PHARMACY') AS by_tokens,
       CASE WHEN by_tokens OR patient_id IS NOT NULL
            THEN json_array(patient_id, patient_token_1, patient_token_2)::VARCHAR END AS patient,
       json_array(event_id, patient_id, patient_token_1, patient_token_2)::VARCHAR AS business_key,
       json_array(service_date, fill_date, claim_through_date, discharge_date, claim_from_date,
                  admit_date, claim_note, feed, provider_id, code, paid_cents)::VARCHAR AS content
FROM stacked
