-- The share of nulls in every column of every listed event snapshot.
-- uses: event_snapshots
WITH flags AS (
    SELECT 'MEDICAL_EVENTS' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM medical_events GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
    UNION ALL BY NAME
    SELECT 'PHARMACY_EVENTS' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM pharmacy_events GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
    UNION ALL BY NAME
    SELECT 'INPATIENT_EVENTS' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM inpatient_events GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
    UNION ALL BY NAME
    SELECT 'NON_INPATIENT_EVENTS' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM non_inpatient_events GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
    UNION ALL BY NAME
    SELECT 'MEDICAL_HEADERS' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM medical_headers GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
    UNION ALL BY NAME
    SELECT 'MEDICAL_SERVICE_LINES' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM medical_service_lines GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
    UNION ALL BY NAME
    SELECT 'PHARMACY' AS table_name, db_name, schema_name, suffix,
           count(*) - count(COLUMNS(* EXCLUDE (db_name, schema_name, suffix))) AS "\0",
           count(*) AS n
    FROM pharmacy GROUP BY GROUPING SETS ((db_name, schema_name, suffix), ())
),
counts AS (
    UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, db_name, schema_name, suffix, n))
    INTO NAME column_name VALUE null_rows
),
shares AS (
    SELECT s.*, column_name, coalesce(null_rows, 0) AS null_rows,
           round(10000 * null_rows / nullif(n, 0))::BIGINT / 100 AS null_pct
    FROM event_snapshots s
    JOIN (SELECT DISTINCT table_name, column_name FROM counts) USING (table_name)
    LEFT JOIN counts USING (db_name, schema_name, table_name, suffix, column_name)
)
SELECT db_name, schema_name, table_name, suffix, column_name, null_rows, null_pct,
       lag(null_pct) OVER (PARTITION BY db_name, schema_name, table_name, column_name
                           ORDER BY place) AS previous_null_pct
FROM shares
