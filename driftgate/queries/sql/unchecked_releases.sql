-- Releases that wait for a review which no run will give them.
-- uses: log_entries, registry_load
WITH waiting AS (
    SELECT * FROM log_entries
    QUALIFY bool_and(status = 'QA') OVER (PARTITION BY db_name ORDER BY position)
)
SELECT db_name,
       if(db_name IN (SELECT db_name FROM qa_targets), 'MARKED_DONE', 'UNREGISTERED') AS reason,
       first(cohort_id ORDER BY position) AS cohort_id,
       first(suffix ORDER BY position) AS suffix,
       count(*) AS waiting_entries,
       min(run_start_time) AS waiting_since
FROM waiting
WHERE db_name NOT IN (SELECT db_name FROM registry_load WHERE disposition = 'PENDING')
GROUP BY db_name
