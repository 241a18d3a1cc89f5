-- Columns that came or went between consecutive snapshots.
-- uses: catalog_snapshots
WITH steps AS (
    SELECT n.db_name, n.schema_name, n.table_name, n.suffix, n.previous_suffix,
           n.column_names AS later, p.column_names AS earlier,
           unnest(list_distinct(n.column_names || p.column_names)) AS column_name
    FROM catalog_snapshots n
    JOIN catalog_snapshots p
      ON p.db_name = n.db_name AND p.schema_name = n.schema_name
     AND p.table_name = n.table_name AND p.suffix = n.previous_suffix
)
SELECT db_name, schema_name, table_name, suffix, column_name, previous_suffix,
       if(list_contains(later, column_name), 'added', 'dropped') AS change
FROM steps
WHERE list_contains(later, column_name) <> list_contains(earlier, column_name)
