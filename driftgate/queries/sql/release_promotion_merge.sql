-- The current drug fills after the releases under review are merged into their baselines.
-- uses: compared_rows
WITH chosen AS (
    SELECT db_name, schema_name, business_key, is_new,
           {'id': event_id, 'patient': patient_id, 'day': fill_date, 'code': code,
            'cents': paid_cents} AS fill
    FROM compared_rows
    WHERE table_name = 'PHARMACY_EVENTS'
    QUALIFY row_number() OVER (
        PARTITION BY db_name, schema_name, is_new, business_key
        ORDER BY loaded_at DESC NULLS LAST, paid_cents DESC NULLS LAST,
                 fill_date DESC NULLS LAST, code DESC NULLS LAST) = 1
),
merged AS (
    SELECT db_name, schema_name, coalesce(n.fill, p.fill) AS kept,
           CASE WHEN p.is_new IS NULL THEN 'inserted'
                WHEN n.is_new IS NULL THEN 'deleted'
                WHEN n.fill IS DISTINCT FROM p.fill THEN 'updated'
                ELSE 'unchanged' END AS state
    FROM (SELECT * FROM chosen WHERE is_new) n
    FULL JOIN (SELECT * FROM chosen WHERE NOT is_new) p USING (db_name, schema_name, business_key)
)
SELECT db_name, schema_name, kept.id AS pharmacy_event_id, kept.patient AS patient_id,
       kept.day AS fill_date, kept.code AS code, kept.cents AS paid_cents, state
FROM merged
