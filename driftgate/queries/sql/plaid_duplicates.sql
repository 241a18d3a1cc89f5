-- The duplicate scorecard of the plaid targets.
-- uses: duplicate_results
SELECT db_name, schema_name,
       max(repeated) FILTER (prefix = 'pharmacy') AS pharmacy_duplicate_rows,
       max(total_rows) FILTER (prefix = 'pharmacy') AS pharmacy_total_rows,
       max(pct) FILTER (prefix = 'pharmacy') AS pharmacy_duplicate_percentage,
       max(repeated) FILTER (prefix = 'medical') AS medical_duplicate_rows,
       max(total_rows) FILTER (prefix = 'medical') AS medical_total_rows,
       max(pct) FILTER (prefix = 'medical') AS medical_duplicate_percentage
FROM duplicate_results
WHERE profile = 'plaid'
GROUP BY ALL
