-- The newest row changes against limits learned from the earlier ones.
-- uses: volume_history, event_snapshots
WITH changes AS (
    SELECT v.*, is_last
    FROM volume_history v
    JOIN event_snapshots USING (db_name, schema_name, table_name, suffix)
    WHERE row_delta_pct IS NOT NULL
),
limits AS (
    SELECT table_name, centre, count(*) AS training_values,
           4.4478 * median(abs(row_delta_pct - centre)) AS margin
    FROM (SELECT *, median(row_delta_pct) OVER (PARTITION BY table_name) AS centre
          FROM changes WHERE NOT is_last)
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name, suffix, row_delta_pct, training_values,
       centre - margin AS lower_pct, centre + margin AS upper_pct,
       row_delta_pct NOT BETWEEN lower_pct AND upper_pct AS unusual
FROM changes
JOIN limits USING (table_name)
WHERE is_last
