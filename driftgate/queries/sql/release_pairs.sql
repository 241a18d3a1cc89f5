-- The release under review and its baseline.
-- uses: baseline_entries
SELECT * EXCLUDE (previous_position, previous_status) FROM baseline_entries
