-- The volume check of all profiles.
-- uses: check_assignment, profile_snapshots, event_rows
WITH delivered AS (
    SELECT db_name, schema_name, table_name, suffix, count(*) AS row_count,
           count(DISTINCT patient_id) AS ids,
           count(DISTINCT (patient_token_1, patient_token_2)) AS pairs
    FROM (SELECT * FROM event_rows UNION ALL BY NAME SELECT * FROM reference_rows)
    GROUP BY ALL
),
counts AS (
    SELECT db_name, schema_name, s.profile, table_name, version,
           coalesce(row_count, 0) AS row_count,
           CASE WHEN has_patients THEN coalesce(if(s.profile = 'ht', pairs, ids), 0) END
               AS patient_count
    FROM profile_snapshots s
    JOIN check_assignment USING (db_name, schema_name)
    LEFT JOIN delivered USING (db_name, schema_name, table_name, suffix)
    WHERE check_name = 'volume' AND error IS NULL
    QUALIFY count(column_names) OVER (PARTITION BY db_name, schema_name, table_name) = 2
)
SELECT n.profile, n.db_name, n.schema_name, n.table_name, n.version, n.row_count,
       n.row_count - p.row_count AS row_delta,
       round(10000 * row_delta / nullif(p.row_count, 0))::BIGINT / 100 AS row_delta_pct,
       n.patient_count,
       n.patient_count - p.patient_count AS patient_delta,
       round(10000 * patient_delta / nullif(p.patient_count, 0))::BIGINT / 100 AS patient_delta_pct,
       row_number() OVER (PARTITION BY n.db_name, n.schema_name
                          ORDER BY n.table_name, n.version)::INT AS position
FROM counts n
LEFT JOIN counts p
       ON (p.db_name, p.schema_name, p.table_name) = (n.db_name, n.schema_name, n.table_name)
      AND n.version = 'new' AND p.version = 'previous'
