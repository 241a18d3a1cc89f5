-- Takes the place of the default check of this name: ht has another drug table, and token pairs.
WITH fills AS (
    SELECT true AS is_new, patient_token_1, patient_token_2, paid_cents
    FROM {{DB}}.{{SCHEMA}}.PHARMACY_{{REVIEW_SUFFIX}}
    UNION ALL
    SELECT false, patient_token_1, patient_token_2, paid_cents
    FROM {{DB}}.{{SCHEMA}}.PHARMACY_{{LATEST_SUFFIX}}
),
patients AS (
    SELECT count_if(is_new) AS new_fills, count_if(NOT is_new) AS old_fills
    FROM fills
    WHERE paid_cents > 0
    GROUP BY patient_token_1, patient_token_2
),
totals AS (
    SELECT coalesce(sum(new_fills), 0) AS new_rows,
           sum(old_fills) AS old_rows,
           count_if(new_fills > 0) AS new_patients,
           count_if(old_fills > 0) AS old_patients
    FROM patients
)
SELECT 'PAID_FILLS' AS table_name,
       new_rows AS row_count,
       double(round(try_divide(100.0 * (new_rows - old_rows), old_rows), 2)) AS row_delta_pct,
       new_patients AS patient_count,
       double(round(try_divide(100.0 * (new_patients - old_patients), old_patients), 2))
           AS patient_delta_pct
FROM totals
