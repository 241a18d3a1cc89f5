-- The items behind each alert: rows, patients or repeated keys, on either side or both.
-- uses: qa_alert_report, profile_snapshots, event_rows
WITH sides AS (
    SELECT alert_type, s.*,
           CASE WHEN alert_type LIKE '% DUPLICATES' THEN 'keys'
                WHEN alert_type LIKE '% PATIENT DELTA' THEN 'patients' ELSE 'rows' END AS kind,
           CASE kind WHEN 'keys' THEN list_prepend(event_id, patient_columns)
                     WHEN 'patients' THEN patient_columns
                     ELSE list_sort(list_intersect(first(column_names) OVER pair,
                                                   last(column_names) OVER pair)) END AS compared
    FROM qa_alert_report a
    JOIN profile_snapshots s USING (db_name, schema_name)
    WHERE a.table_name IN (s.table_name, s.bucket)
       OR (alert_type = 'PHARMACY_EVENTS DUPLICATES' AND s.table_name = 'PHARMACY')
    WINDOW pair AS (PARTITION BY db_name, schema_name, alert_type ORDER BY version
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
delivered AS (
    SELECT db_name, schema_name, table_name, suffix, to_json(r) AS whole FROM event_rows r
    UNION ALL
    SELECT db_name, schema_name, table_name, suffix, to_json(r) FROM reference_rows r
),
items AS (
    SELECT db_name, schema_name, alert_type, kind,
           [whole ->> name FOR name IN compared IF name <> 'loaded_at'] AS item,
           count(*) FILTER (version = 'new') AS new_rows,
           count(*) FILTER (version = 'previous') AS old_rows
    FROM sides JOIN delivered USING (db_name, schema_name, table_name, suffix)
    WHERE list_has_all(column_names, compared)
    GROUP BY ALL
),
weighed AS (
    SELECT *, if(kind = 'rows', new_rows, (new_rows > (kind = 'keys')::INT)::INT) AS n,
              if(kind = 'rows', old_rows, (old_rows > (kind = 'keys')::INT)::INT) AS p
    FROM items
    WHERE NOT (kind = 'patients' AND len(item) = 1 AND item[1] IS NULL)
)
SELECT db_name, schema_name, alert_type, table_name AS source_table,
       coalesce(sum(n - least(n, p)), 0)::BIGINT AS only_new,
       coalesce(sum(p - least(n, p)), 0)::BIGINT AS only_previous,
       coalesce(sum(least(n, p)), 0)::BIGINT AS in_both
FROM sides LEFT JOIN weighed USING (db_name, schema_name, alert_type)
WHERE version = 'new'
GROUP BY ALL
