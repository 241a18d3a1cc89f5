-- The newest discharge that had happened when it was loaded. Two equal dates raise an alert.
SELECT 'INPATIENT DISCHARGE DATE LATEST' AS test, max(discharge_date) AS result
FROM {{DB}}.{{SCHEMA}}.INPATIENT_EVENTS_{{REVIEW_SUFFIX}}
WHERE unix_date(discharge_date) * 86400L <= unix_seconds(loaded_at)
UNION ALL
SELECT 'INPATIENT DISCHARGE DATE PREVIOUS', max(discharge_date)
FROM {{DB}}.{{SCHEMA}}.INPATIENT_EVENTS_{{LATEST_SUFFIX}}
WHERE unix_date(discharge_date) * 86400L <= unix_seconds(loaded_at)
