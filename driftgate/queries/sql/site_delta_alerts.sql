-- Row and patient delta alerts from a site's checks.
-- uses: site_cells
SELECT row_id, cell_no, run_id, db_name, schema_name, pct, row_table AS table_name,
       row_table || ' ' || split_part(name, '_', 1) || ' DELTA' AS alert_type,
       regexp_replace(replace(row_table, '_', ' '), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           || ' ' || lower(split_part(name, '_', 1)) || ' delta > ±2% → ' || shown || '%' AS message
FROM site_cells
WHERE name IN ('ROW_DELTA_PCT', 'PATIENT_DELTA_PCT') AND abs(pct) > 2
