-- The duplicate scorecard of the ht targets.
-- uses: duplicate_results
SELECT db_name, schema_name,
       max(repeated) FILTER (prefix = 'pharmacy') AS pharmacy_duplicate_rows,
       max(total_rows) FILTER (prefix = 'pharmacy') AS pharmacy_total_rows,
       max(pct) FILTER (prefix = 'pharmacy') AS pharmacy_duplicate_percentage,
       max(repeated) FILTER (prefix = 'headers') AS headers_duplicate_rows,
       max(total_rows) FILTER (prefix = 'headers') AS headers_total_rows,
       max(pct) FILTER (prefix = 'headers') AS headers_duplicate_percentage
FROM duplicate_results
WHERE profile = 'ht'
GROUP BY ALL
