-- The three checks of each running target, and why any of them cannot run.
-- uses: release_gate, profile_snapshots
WITH needs AS (
    SELECT *, 'freshness' AS check_name, dates AS needed
    FROM profile_snapshots WHERE dates IS NOT NULL
    UNION ALL
    SELECT *, 'duplicates', list_prepend(event_id, patient_columns)
    FROM profile_snapshots WHERE event_id IS NOT NULL AND version = 'new'
    UNION ALL
    SELECT *, 'volume', if(has_patients, patient_columns, [])
    FROM profile_snapshots WHERE NOT optional
),
checks AS (
    SELECT db_name, schema_name, profile,
           unnest(['freshness', 'duplicates', 'volume']) AS check_name
    FROM release_gate WHERE outcome = 'RUN'
)
SELECT db_name, schema_name, check_name, checks.profile,
       CASE WHEN count(table_name) = 0 THEN 'NO_DEFINITION'
            WHEN bool_or(column_names IS NULL) THEN 'MISSING_TABLE'
            WHEN bool_or(NOT list_has_all(column_names, needed)) THEN 'MISSING_COLUMN' END AS error
FROM checks
LEFT JOIN needs USING (db_name, schema_name, check_name)
GROUP BY db_name, schema_name, check_name, checks.profile
