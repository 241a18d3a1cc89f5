-- The releases that the rejection model scores, with the decision on each.
-- uses: event_snapshots, log_entries
SELECT DISTINCT db_name, schema_name, suffix,
       CASE status WHEN 'REJECTED' THEN 1 WHEN 'ARCHIVED' THEN 0 WHEN 'LATEST' THEN 0 END AS label
FROM event_snapshots
LEFT JOIN (SELECT db_name, suffix, arg_min(status, position) AS status
           FROM log_entries GROUP BY ALL)
     USING (db_name, suffix)
WHERE previous_suffix IS NOT NULL
