-- The rows of each snapshot by the rules that they break.
-- uses: event_rows
WITH judged AS (
    SELECT db_name, schema_name, table_name, suffix,
           event_id IS NULL AS no_id,
           nullif(patient_id, 9999999999) IS NULL
               AND nullif(patient_token_1, '0000000000000000') IS NULL
               AND nullif(patient_token_2, '0000000000000000') IS NULL AS no_patient,
           business_date IS NULL AND table_name <> 'MEDICAL_HEADERS' AS no_date,
           (business_date > make_timestamp(epoch_us(loaded_at))::DATE) IS TRUE AS future,
           (discharge_date < admit_date OR claim_through_date < claim_from_date
               OR service_to < service_from) IS TRUE AS reversed
    FROM event_rows
)
SELECT db_name, schema_name, table_name, suffix, count(*) AS total_rows,
       count(*) FILTER (no_id) AS missing_id,
       count(*) FILTER (no_patient) AS missing_patient,
       count(*) FILTER (no_date) AS missing_date,
       count(*) FILTER (future) AS future_date,
       count(*) FILTER (reversed) AS reversed_dates,
       count(*) FILTER (NOT (no_id OR no_patient OR no_date OR future OR reversed)) AS valid_rows
FROM judged
GROUP BY ALL
