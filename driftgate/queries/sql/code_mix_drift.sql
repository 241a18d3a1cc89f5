-- The distance between the code mixes of consecutive snapshots.
-- uses: event_rows, event_snapshots
WITH codes AS (
    SELECT db_name, schema_name, table_name, suffix, count(*) AS n,
           upper(coalesce(regexp_replace(code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''))
               AS clean_code
    FROM event_rows
    GROUP BY ALL
),
shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY db_name, schema_name, table_name, suffix) AS share
    FROM codes
),
mixes AS (
    SELECT s.db_name, s.schema_name, s.table_name, s.suffix, s.previous_suffix, clean_code,
           coalesce(max(share) FILTER (c.suffix = s.suffix), 0) AS later,
           coalesce(max(share) FILTER (c.suffix = s.previous_suffix), 0) AS earlier
    FROM event_snapshots s
    JOIN shares c USING (db_name, schema_name, table_name)
    WHERE c.suffix IN (s.suffix, s.previous_suffix)
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name, suffix, previous_suffix,
       sum(abs(later - earlier)) / 2 AS distance,
       count(*) FILTER (earlier = 0) AS new_codes, count(*) FILTER (later = 0) AS lost_codes
FROM mixes
GROUP BY ALL
HAVING max(later) > 0 AND max(earlier) > 0
