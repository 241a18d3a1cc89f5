-- What a restarted run writes, and what the run after it writes.
-- uses: qa_run, qa_detail_report, qa_alert_report
WITH written AS (
    SELECT db_name, schema_name, status, error_count,
           (SELECT count(*) FROM qa_detail_report d
            WHERE d.db_name = s.db_name AND d.schema_name = s.schema_name) AS detail_rows,
           (SELECT count(*) FROM qa_alert_report a
            WHERE a.db_name = s.db_name AND a.schema_name = s.schema_name) AS alert_rows
    FROM qa_run s
)
SELECT 2 AS run_no, * FROM written
UNION ALL
SELECT 3, * FROM written WHERE status <> 'QA_EXECUTED'
