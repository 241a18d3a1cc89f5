-- Counts, duplicates and dates of each event snapshot that has rows.
-- uses: event_rows
SELECT db_name, schema_name, table_name, suffix,
       count(*) AS row_count,
       count(DISTINCT patient) AS patient_count,
       count(DISTINCT business_key) FILTER (copies > 1) AS duplicate_keys,
       count(*) FILTER (copies > 1) AS duplicate_rows,
       min(business_date) AS min_date,
       max(business_date) AS max_date
FROM (SELECT *, count(*) OVER (PARTITION BY db_name, schema_name, table_name, suffix, business_key)
                    AS copies
      FROM event_rows)
GROUP BY ALL
