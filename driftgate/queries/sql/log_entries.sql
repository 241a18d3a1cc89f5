-- Every log entry with its position, trimmed status, table names and suffix.
-- uses: manifest_names
SELECT db_name, cohort_id, run_start_time,
       row_number() OVER (
           PARTITION BY db_name
           ORDER BY run_start_time DESC NULLS LAST, cohort_id DESC NULLS LAST,
                    log.status DESC NULLS LAST, table_info DESC NULLS LAST)::INT AS position,
       coalesce(regexp_replace(log.status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '')
           AS status,
       coalesce(parsed.names, []) AS names,
       [regexp_extract(name, '_([^_]+)$', 1)
        FOR name IN list_append(coalesce(parsed.names, []), table_info)
        IF regexp_matches(name, '_[^_]+$')][1] AS suffix
FROM cohort_metadata log
LEFT JOIN manifest_names parsed USING (table_info)
