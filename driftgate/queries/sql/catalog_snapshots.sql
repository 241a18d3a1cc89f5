-- The listed snapshots, each with its place in its series.
WITH split AS (
    SELECT db_name, schema_name, column_names, created_at,
           regexp_extract(object_name, '(?s)^(.+)_([^_]+)$', 1) AS table_name,
           regexp_extract(object_name, '(?s)^(.+)_([^_]+)$', 2) AS suffix
    FROM table_catalog
)
SELECT *,
       row_number() OVER series AS place,
       lag(suffix) OVER series AS previous_suffix,
       lead(suffix) OVER series IS NULL AS is_last
FROM split
WHERE suffix <> ''
WINDOW series AS (PARTITION BY db_name, schema_name, table_name ORDER BY created_at, suffix)
