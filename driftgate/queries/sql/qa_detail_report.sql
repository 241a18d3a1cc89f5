-- All results and failures, with their provenance.
-- uses: plaid_freshness, krd_freshness, ht_freshness, plaid_volume, krd_volume, ht_volume
-- uses: plaid_duplicates, krd_duplicates, ht_duplicates, check_assignment, release_gate
WITH results AS (
    SELECT 'freshness' AS check_name, * FROM plaid_freshness
    UNION ALL BY NAME SELECT 'freshness' AS check_name, * FROM krd_freshness
    UNION ALL BY NAME SELECT 'freshness' AS check_name, * FROM ht_freshness
    UNION ALL BY NAME SELECT 'volume' AS check_name, * FROM plaid_volume
    UNION ALL BY NAME SELECT 'volume' AS check_name, * FROM krd_volume
    UNION ALL BY NAME SELECT 'volume' AS check_name, * FROM ht_volume
    UNION ALL BY NAME SELECT 'duplicates' AS check_name, * FROM plaid_duplicates
    UNION ALL BY NAME SELECT 'duplicates' AS check_name, * FROM krd_duplicates
    UNION ALL BY NAME SELECT 'duplicates' AS check_name, * FROM ht_duplicates
    UNION ALL BY NAME
    SELECT db_name, schema_name, check_name, error FROM check_assignment WHERE error IS NOT NULL
    UNION ALL BY NAME
    SELECT db_name, schema_name, 'N/A' AS check_name, outcome AS error
    FROM release_gate WHERE outcome = 'ERROR_SUFFIX'
)
SELECT db_name, schema_name, check_name, test, table_name, version,
       if(error IN ('NO_DEFINITION', 'ERROR_SUFFIX'), NULL, db_name || '.' || schema_name)
           AS tablename,
       if(error IN ('NO_DEFINITION', 'ERROR_SUFFIX'), '', review_table) AS qa_table,
       if(error IN ('NO_DEFINITION', 'ERROR_SUFFIX'), '', latest_table) AS prev_table,
       error,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS checked_at,
       results.* EXCLUDE (db_name, schema_name, check_name, test, table_name, version, error,
                          position)
FROM results
JOIN release_gate USING (db_name, schema_name)
