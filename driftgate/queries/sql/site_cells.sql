-- Each cell of a site's check rows, with its number and the table that its row is about.
WITH cells AS (
    SELECT row_id, run_id, db_name, schema_name, cell_no, upper(cell.col) AS name, cell.val AS val,
           regexp_replace(cell.val, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM (SELECT *, generate_subscripts(cells, 1)::INT AS cell_no, unnest(cells) AS cell
          FROM site_check_rows)
)
SELECT *,
       CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) END AS pct,
       try_cast(text AS DECIMAL(38, 2))::VARCHAR AS shown,
       coalesce(arg_min(val, cell_no) FILTER (name = 'TABLE_NAME' AND text <> '') OVER own_row,
                arg_min(val, cell_no) FILTER (name = 'TABLE' AND text <> '') OVER own_row,
                db_name || '.' || schema_name) AS row_table
FROM cells
WINDOW own_row AS (PARTITION BY row_id)
