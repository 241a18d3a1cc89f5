-- The summary of a run.
-- uses: release_gate, qa_detail_report
SELECT db_name, schema_name, review_table, latest_table,
       coalesce(sum(row_count) FILTER (version = 'new'), 0)::BIGINT AS review_row_count,
       coalesce(sum(row_count) FILTER (version = 'previous'), 0)::BIGINT AS latest_row_count,
       if(outcome = 'RUN', 'QA_EXECUTED', outcome) AS status,
       count(error) AS error_count,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS checked_at
FROM release_gate
LEFT JOIN qa_detail_report USING (db_name, schema_name)
GROUP BY db_name, schema_name, review_table, latest_table, outcome
