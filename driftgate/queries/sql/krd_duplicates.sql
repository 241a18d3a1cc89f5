-- The duplicate scorecard of the krd targets.
-- uses: duplicate_results
SELECT db_name, schema_name,
       max(repeated) FILTER (prefix = 'rx') AS rx_duplicate_rows,
       max(total_rows) FILTER (prefix = 'rx') AS rx_total_rows,
       max(pct) FILTER (prefix = 'rx') AS rx_duplicate_percentage,
       max(repeated) FILTER (prefix = 'inpatient') AS inpatient_duplicate_rows,
       max(total_rows) FILTER (prefix = 'inpatient') AS inpatient_total_rows,
       max(pct) FILTER (prefix = 'inpatient') AS inpatient_duplicate_percentage,
       max(repeated) FILTER (prefix = 'non_inpatient') AS non_inpatient_duplicate_rows,
       max(total_rows) FILTER (prefix = 'non_inpatient') AS non_inpatient_total_rows,
       max(pct) FILTER (prefix = 'non_inpatient') AS non_inpatient_duplicate_percentage
FROM duplicate_results
WHERE profile = 'krd'
GROUP BY ALL
