-- Each database's newest release once the whole log has arrived.
-- uses: log_entries
SELECT db_name, count(*) OVER (PARTITION BY db_name) AS entries, cohort_id, run_start_time, status,
       status = 'QA' AS awaits_review,
       lead(cohort_id) OVER (PARTITION BY db_name ORDER BY position) AS previous_cohort_id
FROM log_entries
QUALIFY position = 1
