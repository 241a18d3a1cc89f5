-- Patients with events dated after their recorded death.
-- uses: event_rows
WITH deaths AS (
    SELECT db_name, schema_name, suffix, patient_id, max(start_date) AS death_date
    FROM reference_rows
    WHERE table_name = 'PATIENT_MORTALITY' AND patient_id <> 9999999999
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name, suffix, patient_id, death_date,
       count(*) AS later_rows, max(business_date) AS last_date
FROM event_rows
JOIN deaths USING (db_name, schema_name, suffix, patient_id)
WHERE business_date > death_date
GROUP BY ALL
