-- The stored alerts once the whole log has arrived.
-- uses: qa_alert_report, release_gate
SELECT db_name, schema_name, alert_type, message, table_name, new_suffix, previous_suffix
FROM qa_alert_report
JOIN release_gate USING (db_name, schema_name)
