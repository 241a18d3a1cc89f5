-- Each registry line with its profile, its owner and whether a run takes it up.
WITH cleaned AS (
    SELECT *, lower(regexp_replace(fabric, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name
    FROM qa_targets
)
SELECT line_no, db_name, schema_name,
       CASE WHEN name IN ('houndstooth', 'encounters', 'encounters+') THEN 'ht'
            WHEN name <> '' THEN name END AS profile,
       coalesce(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
           AS recipient,
       CASE WHEN line_no > min(line_no) OVER (PARTITION BY db_name, schema_name) THEN 'REPEATED'
            WHEN lower(regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                 = 'qa done' THEN 'DONE'
            ELSE 'PENDING' END AS disposition
FROM cleaned
