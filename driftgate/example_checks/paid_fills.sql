-- Volume of the drug fills that were actually paid for. The two _delta_pct columns raise alerts.
WITH fills AS (
    SELECT true AS is_new, patient_id, paid_cents
    FROM {{DB}}.{{SCHEMA}}.PHARMACY_EVENTS_{{REVIEW_SUFFIX}}
    UNION ALL
    SELECT false, patient_id, paid_cents
    FROM {{DB}}.{{SCHEMA}}.PHARMACY_EVENTS_{{LATEST_SUFFIX}}
),
patients AS (
    SELECT patient_id, count_if(is_new) AS new_fills, count_if(NOT is_new) AS old_fills
    FROM fills
    WHERE paid_cents > 0
    GROUP BY patient_id
),
totals AS (
    SELECT coalesce(sum(new_fills), 0) AS new_rows,
           sum(old_fills) AS old_rows,
           count(patient_id) FILTER (WHERE new_fills > 0) AS new_patients,
           count(patient_id) FILTER (WHERE old_fills > 0) AS old_patients
    FROM patients
)
SELECT 'PAID_FILLS' AS TABLE_NAME,
       new_rows AS ROW_COUNT,
       double(round(try_divide(100.0 * (new_rows - old_rows), old_rows), 2)) AS ROW_DELTA_PCT,
       new_patients AS PATIENT_COUNT,
       double(round(try_divide(100.0 * (new_patients - old_patients), old_patients), 2))
           AS PATIENT_DELTA_PCT
FROM totals
