-- The registry after one run.
-- uses: registry_load, release_gate
SELECT line_no, t.db_name, t.schema_name, nullif(fabric, '') AS fabric,
       CASE WHEN disposition <> 'PENDING' THEN nullif(status, '')
            WHEN outcome = 'RUN' THEN 'QA done'
            WHEN outcome = 'SKIPPED_RELEASED' THEN 'Released'
            WHEN outcome = 'NO_METADATA' THEN 'NO_METADATA'
            ELSE 'ERROR' END AS status,
       nullif(email, '') AS email, nullif(remark, '') AS remark
FROM qa_targets t
JOIN registry_load USING (line_no)
LEFT JOIN release_gate g ON g.db_name = t.db_name AND g.schema_name = t.schema_name
