-- Rows and patients of the ht tables in both releases.
-- uses: volume_results
SELECT * EXCLUDE (profile) FROM volume_results WHERE profile = 'ht'
