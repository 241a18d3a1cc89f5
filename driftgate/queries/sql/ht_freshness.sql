-- The newest dates of the ht tables in both releases.
-- uses: freshness_results
SELECT db_name, schema_name, test, result FROM freshness_results WHERE profile = 'ht'
