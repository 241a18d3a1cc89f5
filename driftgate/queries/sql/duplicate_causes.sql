-- Why the keys of a new release repeat.
-- uses: compared_rows
WITH keys AS (
    SELECT db_name, schema_name, table_name,
           CASE WHEN event_id IS NULL THEN 'missing_id'
                WHEN count(DISTINCT (content, loaded_at)) FILTER (is_new) = 1 THEN 'identical'
                WHEN count(DISTINCT content) FILTER (is_new) = 1 THEN 'reloaded'
                ELSE 'conflicting' END AS cause,
           count(*) FILTER (NOT is_new) > 1 AS inherited,
           count(*) FILTER (is_new) AS copies
    FROM compared_rows
    WHERE table_name <> 'MEDICAL_SERVICE_LINES'
    GROUP BY db_name, schema_name, table_name, business_key, event_id
)
SELECT db_name, schema_name, table_name, cause, inherited,
       count(*) AS duplicate_keys, sum(copies)::BIGINT AS duplicate_rows
FROM keys
WHERE copies > 1
GROUP BY ALL
