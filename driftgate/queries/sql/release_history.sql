-- Each database's releases from newest to oldest.
-- uses: log_entries
SELECT db_name, position, cohort_id, run_start_time, status,
       coalesce(array_to_string(names, ','), '') AS table_list, suffix
FROM log_entries
