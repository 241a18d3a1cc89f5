-- The metrics of each service-line snapshot once it has loaded.
SELECT db_name, schema_name, suffix, count(*) AS row_count,
       count(DISTINCT (patient_token_1, patient_token_2)) AS patient_count,
       max(coalesce(service_to, service_from, date_of_service)) AS max_date,
       max(loaded_at) AS last_loaded_at
FROM medical_service_lines
GROUP BY ALL
