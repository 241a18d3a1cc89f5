-- The outcome of each pending target, and the releases to compare.
-- uses: registry_load, release_history, release_pairs
WITH decided AS (
    SELECT t.db_name, t.schema_name, t.profile, p.new_suffix, p.previous_suffix,
           one.table_list AS first_list, two.table_list AS second_list,
           one.cohort_id AS first_id, two.cohort_id AS second_id,
           CASE WHEN t.db_name NOT IN (
                        SELECT db_name FROM table_catalog
                        WHERE schema_name = 'INTERNAL' AND object_name = 'COHORT_METADATA')
                    THEN 'ERROR'
                WHEN one.position IS NULL THEN 'NO_METADATA'
                WHEN one.status <> 'QA' THEN 'SKIPPED_RELEASED'
                WHEN regexp_full_match(p.new_suffix || p.previous_suffix, '[A-Za-z0-9]+') THEN 'RUN'
                ELSE 'ERROR_SUFFIX' END AS outcome
    FROM registry_load t
    LEFT JOIN release_history one ON one.db_name = t.db_name AND one.position = 1
    LEFT JOIN release_history two ON two.db_name = t.db_name AND two.position = 2
    LEFT JOIN release_pairs p ON p.db_name = t.db_name
    WHERE t.disposition = 'PENDING'
)
SELECT db_name, schema_name, profile, outcome,
       CASE WHEN outcome = 'RUN' THEN new_suffix END AS new_suffix,
       CASE WHEN outcome = 'RUN' THEN previous_suffix END AS previous_suffix,
       coalesce(CASE WHEN outcome IN ('RUN', 'ERROR_SUFFIX') THEN first_list
                     WHEN outcome = 'SKIPPED_RELEASED' THEN 'cohort:' || first_id END, '')
           AS review_table,
       coalesce(CASE WHEN outcome IN ('RUN', 'ERROR_SUFFIX') THEN second_list
                     WHEN outcome = 'SKIPPED_RELEASED' THEN 'cohort:' || second_id END, '')
           AS latest_table
FROM decided
