-- The freshness check of all profiles.
-- uses: check_assignment, profile_snapshots, listed_metrics
SELECT s.profile, db_name, schema_name, bucket, version,
       printf(if(s.profile = 'ht', '%s (%s)', '%s %s'),
              label, if(version = 'new', 'LATEST', 'PREVIOUS')) AS test,
       max_date::VARCHAR AS result
FROM profile_snapshots s
JOIN check_assignment USING (db_name, schema_name)
JOIN listed_metrics USING (db_name, schema_name, table_name, suffix)
WHERE check_name = 'freshness' AND error IS NULL AND dates IS NOT NULL
