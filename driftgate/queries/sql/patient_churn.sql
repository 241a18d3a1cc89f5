-- Patients kept, added and lost.
-- uses: compared_tables, compared_rows
WITH patients AS (
    SELECT db_name, schema_name, table_name, patient,
           bool_or(is_new) AS now, bool_or(NOT is_new) AS earlier
    FROM compared_rows
    WHERE patient IS NOT NULL
    GROUP BY ALL
),
counts AS (
    SELECT db_name, schema_name, table_name,
           count(*) FILTER (now AND earlier) AS kept,
           count(*) FILTER (NOT earlier) AS added,
           count(*) FILTER (NOT now) AS lost
    FROM compared_tables
    LEFT JOIN patients USING (db_name, schema_name, table_name)
    GROUP BY ALL
)
SELECT *, round(10000 * lost / nullif(kept + lost, 0))::BIGINT / 100 AS lost_pct FROM counts
