-- Each event snapshot that has rows or is listed.
-- uses: event_rows, event_snapshots
SELECT db_name, schema_name, table_name || '_' || suffix AS object_name,
       bool_or(place IS NOT NULL) AS listed,
       count(business_key) AS row_count,
       coalesce(sum(paid_cents), 0)::BIGINT AS paid_total,
       max(loaded_at) AS last_loaded_at
FROM event_rows
FULL JOIN event_snapshots USING (db_name, schema_name, table_name, suffix)
GROUP BY ALL
