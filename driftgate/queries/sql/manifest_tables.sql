-- Each table name of each manifest.
-- uses: log_entries
SELECT *, nullif(regexp_extract(object_name, '_([^_]+)$', 1), '') AS suffix
FROM (SELECT db_name, cohort_id, generate_subscripts(names, 1)::INT AS ordinal,
             unnest(names) AS object_name
      FROM log_entries)
