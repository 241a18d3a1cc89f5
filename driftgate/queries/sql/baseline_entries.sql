-- Each database's entry under review, and the entry that serves as its baseline.
-- uses: log_entries
WITH reviews AS (
    SELECT * FROM log_entries
    WHERE status = 'QA'
    QUALIFY position = min(position) OVER (PARTITION BY db_name)
),
candidates AS (
    SELECT 1 AS rule, * FROM log_entries WHERE status = 'LATEST'
    UNION ALL
    SELECT 2, e.* FROM log_entries e
    JOIN reviews r ON e.db_name = r.db_name AND e.position = r.position + 1
    UNION ALL
    SELECT 3, * FROM log_entries WHERE status <> 'QA'
),
baselines AS (
    SELECT * FROM candidates
    WHERE suffix IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db_name ORDER BY rule, position) = 1
)
SELECT db_name, r.position AS review_position, r.cohort_id AS new_cohort_id, r.suffix AS new_suffix,
       b.cohort_id AS previous_cohort_id, b.suffix AS previous_suffix, b.rule AS baseline_rule,
       b.position AS previous_position, b.status AS previous_status
FROM reviews r
LEFT JOIN baselines b USING (db_name)
