-- Business keys whose rows differ between the two releases.
-- uses: compared_rows
WITH keys AS (
    SELECT db_name, schema_name, table_name, event_id, patient_id, patient_token_1, patient_token_2,
           coalesce(list(content ORDER BY content) FILTER (is_new), []) AS now,
           coalesce(list(content ORDER BY content) FILTER (NOT is_new), []) AS earlier
    FROM compared_rows
    WHERE table_name <> 'MEDICAL_SERVICE_LINES'
    GROUP BY ALL
)
SELECT * EXCLUDE (now, earlier),
       CASE WHEN len(earlier) = 0 THEN 'added' WHEN len(now) = 0 THEN 'removed' ELSE 'changed' END
           AS change,
       len(now) AS new_rows, len(earlier) AS previous_rows
FROM keys
WHERE now <> earlier
