-- Claims whose header and lines disagree.
WITH headers AS (
    SELECT db_name, schema_name, suffix, encounter_key, count(*) AS n, max(paid_cents) AS cents
    FROM medical_headers GROUP BY ALL
),
lines AS (
    SELECT db_name, schema_name, suffix, encounter_key, count(*) AS n,
           sum(paid_cents)::BIGINT AS cents
    FROM medical_service_lines GROUP BY ALL
)
SELECT db_name, schema_name, suffix, encounter_key,
       CASE WHEN h.n IS NULL THEN 'NO_HEADER'
            WHEN l.n IS NULL THEN 'NO_LINES'
            WHEN h.cents <> l.cents THEN 'AMOUNT_DIFFERS' END AS finding,
       coalesce(h.n, 0) AS header_rows, coalesce(l.n, 0) AS line_rows,
       h.cents AS header_cents, l.cents AS line_cents
FROM headers h
FULL JOIN lines l USING (db_name, schema_name, suffix, encounter_key)
WHERE encounter_key IS NOT NULL AND finding IS NOT NULL
