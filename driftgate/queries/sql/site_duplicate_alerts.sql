-- Duplicate alerts from a site's checks.
-- uses: site_cells
SELECT row_id, cell_no, run_id, db_name, schema_name, pct,
       CASE WHEN contains(name, 'NON_INPATIENT') THEN 'NON_INPATIENT_EVENTS'
            WHEN contains(name, 'INPATIENT') THEN 'INPATIENT_EVENTS'
            WHEN regexp_matches(name, 'RX|PHARMACY') THEN 'PHARMACY_EVENTS'
            WHEN contains(name, 'HEADERS') THEN 'MEDICAL_HEADERS'
            WHEN contains(name, 'SERVICE_LINE') THEN 'MEDICAL_SERVICE_LINES'
            WHEN contains(name, 'MEDICAL') THEN 'MEDICAL_EVENTS'
            ELSE row_table END AS table_name,
       table_name || ' DUPLICATES' AS alert_type,
       'Duplicates detected -> ' || shown || '%' AS message
FROM site_cells
WHERE ends_with(name, 'DUPLICATE_PERCENTAGE') AND pct > 0
