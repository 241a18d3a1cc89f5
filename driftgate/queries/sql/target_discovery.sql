-- Every registered or delivered target, with the profile that its last release fits.
-- uses: registry_load, catalog_snapshots, profile_tables
WITH newest AS (
    SELECT db_name, schema_name, last(suffix ORDER BY created_at, suffix) AS suffix
    FROM catalog_snapshots SEMI JOIN profile_tables USING (table_name)
    GROUP BY ALL
),
fits AS (
    SELECT db_name, schema_name, profile AS found_profile, count(created_at) / count(*) AS fit,
           list(table_name ORDER BY table_name) FILTER (created_at IS NULL) AS missing
    FROM (SELECT * FROM newest, profile_tables WHERE NOT optional)
    LEFT JOIN catalog_snapshots USING (db_name, schema_name, table_name, suffix)
    GROUP BY db_name, schema_name, profile
    HAVING fit > 0.5
    QUALIFY row_number() OVER (PARTITION BY db_name, schema_name ORDER BY fit DESC, profile) = 1
)
SELECT db_name, schema_name, line_no, profile AS declared_profile, suffix, found_profile,
       coalesce(missing, []) AS missing_tables,
       CASE WHEN line_no IS NULL THEN 'UNREGISTERED'
            WHEN suffix IS NULL THEN 'NO_TABLES'
            WHEN found_profile IS NULL THEN 'UNRECOGNISED'
            WHEN profile IS DISTINCT FROM found_profile THEN 'PROFILE_DIFFERS'
            ELSE 'OK' END AS finding
FROM (SELECT * FROM registry_load WHERE disposition <> 'REPEATED')
FULL JOIN (SELECT * FROM newest LEFT JOIN fits USING (db_name, schema_name))
     USING (db_name, schema_name)
