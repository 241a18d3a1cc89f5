-- The messages of a run, without their wording and their paths.
-- uses: release_gate, registry_load, qa_alert_report
SELECT db_name, schema_name, recipient,
       'QA Report & Alerts for ' || db_name || '.' || schema_name AS subject,
       count(alert_type) AS alert_count, 1 + (count(alert_type) > 0)::INT AS attachment_count
FROM release_gate
JOIN registry_load USING (db_name, schema_name)
LEFT JOIN qa_alert_report USING (db_name, schema_name)
WHERE outcome IN ('RUN', 'ERROR_SUFFIX') AND disposition = 'PENDING' AND recipient <> ''
GROUP BY ALL
