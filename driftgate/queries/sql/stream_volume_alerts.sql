-- The volume alerts on drug fills once the new releases have loaded.
-- uses: run_versions, listed_metrics
WITH sides AS (
    SELECT version, m.* FROM run_versions JOIN listed_metrics m USING (db_name, schema_name, suffix)
    WHERE table_name = 'PHARMACY_EVENTS'
)
SELECT db_name, schema_name, n.row_count, n.patient_count,
       round(10000 * (n.row_count - p.row_count) / nullif(p.row_count, 0))::BIGINT / 100
           AS row_delta_pct,
       round(10000 * (n.patient_count - p.patient_count) / nullif(p.patient_count, 0))::BIGINT
           / 100 AS patient_delta_pct,
       (abs(row_delta_pct) > 2) IS TRUE AS row_alert,
       (abs(patient_delta_pct) > 2) IS TRUE AS patient_alert
FROM sides n
JOIN sides p USING (db_name, schema_name)
WHERE n.version = 'new' AND p.version = 'previous'
