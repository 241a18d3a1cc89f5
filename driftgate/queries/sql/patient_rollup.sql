-- Rows and distinct patients under review, at four levels.
-- uses: run_versions, event_rows
SELECT id_kind,
       CASE grouping(db_name, schema_name, table_name)
           WHEN 0 THEN 'table' WHEN 1 THEN 'target' WHEN 3 THEN 'database' ELSE 'all' END AS level,
       db_name, schema_name, table_name,
       count(*) AS row_count, count(DISTINCT patient) AS patient_count
FROM (SELECT *, if(by_tokens, 'tokens', 'patient_id') AS id_kind
      FROM event_rows JOIN run_versions USING (db_name, schema_name, suffix)
      WHERE version = 'new')
GROUP BY id_kind, ROLLUP (db_name, schema_name, table_name)
