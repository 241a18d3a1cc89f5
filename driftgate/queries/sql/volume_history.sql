-- Rows and patients of every listed event snapshot, against its predecessor.
-- uses: listed_metrics
SELECT n.db_name, n.schema_name, n.table_name, n.suffix, n.previous_suffix, n.row_count,
       n.row_count - p.row_count AS row_delta,
       round(10000 * row_delta / nullif(p.row_count, 0))::BIGINT / 100 AS row_delta_pct,
       n.patient_count,
       n.patient_count - p.patient_count AS patient_delta,
       round(10000 * patient_delta / nullif(p.patient_count, 0))::BIGINT / 100 AS patient_delta_pct
FROM listed_metrics n
LEFT JOIN listed_metrics p
       ON p.db_name = n.db_name AND p.schema_name = n.schema_name
      AND p.table_name = n.table_name AND p.suffix = n.previous_suffix
