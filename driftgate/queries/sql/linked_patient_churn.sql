-- Persons kept, added and lost, and pairs that merely changed.
-- uses: compared_tables, compared_rows, token_identity_groups
WITH pairs AS (
    SELECT db_name, schema_name, table_name, group_id, patient,
           bool_or(is_new) AS now, bool_or(NOT is_new) AS earlier
    FROM compared_rows r
    JOIN token_identity_groups g
      ON r.patient_token_1 IS NOT DISTINCT FROM g.patient_token_1
     AND r.patient_token_2 IS NOT DISTINCT FROM g.patient_token_2
    GROUP BY ALL
),
persons AS (
    SELECT *, bool_or(now) OVER person AS stays, bool_or(earlier) OVER person AS was_there
    FROM pairs
    WINDOW person AS (PARTITION BY db_name, schema_name, table_name, group_id)
)
SELECT db_name, schema_name, table_name,
       count(DISTINCT group_id) FILTER (stays AND was_there) AS kept_persons,
       count(DISTINCT group_id) FILTER (NOT was_there) AS added_persons,
       count(DISTINCT group_id) FILTER (NOT stays) AS lost_persons,
       count(*) FILTER (NOT now) AS lost_pairs,
       count(*) FILTER (NOT now AND stays) AS relinked_pairs
FROM compared_tables
LEFT JOIN persons USING (db_name, schema_name, table_name)
WHERE table_name IN ('MEDICAL_HEADERS', 'MEDICAL_SERVICE_LINES', 'PHARMACY')
GROUP BY ALL
