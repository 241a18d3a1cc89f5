-- The example check on paid fills, for every running target.
-- uses: run_versions, catalog_snapshots
WITH sides AS (
    SELECT db_name, schema_name, version,
           count(paid_cents) AS fills, count(DISTINCT patient_id) AS patients
    FROM run_versions
    JOIN catalog_snapshots USING (db_name, schema_name, suffix)
    LEFT JOIN (SELECT * FROM pharmacy_events WHERE paid_cents > 0)
         USING (db_name, schema_name, suffix)
    WHERE table_name = 'PHARMACY_EVENTS'
    GROUP BY ALL
),
results AS (
    SELECT db_name, schema_name, 'PAID_FILLS' AS table_name, n.fills AS row_count,
           round(10000 * (n.fills - p.fills) / nullif(p.fills, 0))::BIGINT / 100 AS row_delta_pct,
           n.patients AS patient_count,
           round(10000 * (n.patients - p.patients) / nullif(p.patients, 0))::BIGINT / 100
               AS patient_delta_pct
    FROM sides n
    JOIN sides p USING (db_name, schema_name)
    WHERE n.version = 'new' AND p.version = 'previous'
)
SELECT db_name, schema_name, table_name, row_count, row_delta_pct, patient_count, patient_delta_pct,
       if(abs(row_delta_pct) > 2, ['PAID_FILLS ROW DELTA'], [])
           || if(abs(patient_delta_pct) > 2, ['PAID_FILLS PATIENT DELTA'], []) AS alert_types,
       CASE WHEN table_name IS NULL THEN 'MISSING_TABLE' END AS error
FROM run_versions
LEFT JOIN results USING (db_name, schema_name)
WHERE version = 'new'
