-- Per column, the records with one row in each release whose value changed.
-- uses: compared_rows, profile_tables
WITH cells AS (
    SELECT db_name, schema_name, table_name, business_key, is_new, column_name,
           whole ->> column_name AS cell
    FROM (SELECT *, to_json(r) AS whole FROM compared_rows r
          QUALIFY count(*) OVER (
              PARTITION BY db_name, schema_name, table_name, business_key, is_new) = 1)
    JOIN (SELECT DISTINCT table_name,
                 unnest(coalesce(dates, ['claim_note'])
                        || ['feed', 'provider_id', 'code', 'paid_cents']) AS column_name
          FROM profile_tables WHERE event_id IS NOT NULL) USING (table_name)
),
counts AS (
    SELECT db_name, schema_name, table_name, column_name,
           count(*) FILTER (p.cell IS NULL AND n.cell IS NOT NULL) AS filled,
           count(*) FILTER (p.cell IS NOT NULL AND n.cell IS NULL) AS emptied,
           count(*) FILTER (p.cell <> n.cell) AS altered,
           count(*) AS matched_records
    FROM cells n
    JOIN cells p USING (db_name, schema_name, table_name, business_key, column_name)
    WHERE n.is_new AND NOT p.is_new
    GROUP BY ALL
)
SELECT *, round(10000 * (filled + emptied + altered) / matched_records)::BIGINT / 100
              AS restated_pct
FROM counts
