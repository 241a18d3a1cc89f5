-- One row per breach of a rule.
-- uses: freshness_results, duplicate_results, volume_results
WITH changes AS (
    SELECT db_name, schema_name, table_name, 'row' AS unit, row_delta_pct AS pct FROM volume_results
    UNION ALL
    SELECT db_name, schema_name, table_name, 'patient', patient_delta_pct FROM volume_results
),
repeats AS (
    SELECT * REPLACE (if(table_name = 'PHARMACY', 'PHARMACY_EVENTS', table_name) AS table_name)
    FROM duplicate_results
),
alerts AS (
    SELECT db_name, schema_name, bucket || ' STALE' AS alert_type,
           bucket || ' SAME → ' || result AS message, bucket AS table_name
    FROM freshness_results
    WHERE result IS NOT NULL
    GROUP BY db_name, schema_name, bucket, result
    HAVING count(*) = 2
    UNION ALL
    SELECT db_name, schema_name, table_name || ' DUPLICATES',
           printf('Duplicates detected -> %.2f%%', pct), table_name
    FROM repeats WHERE pct > 0
    UNION ALL
    SELECT db_name, schema_name, table_name || ' ' || upper(unit) || ' DELTA',
           printf('%s %s delta > ±2%% → %.2f%%', replace(table_name, '_', ' '), unit, pct),
           table_name
    FROM changes WHERE abs(pct) > 2
)
SELECT *, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS checked_at FROM alerts
