-- The unbroken runs of releases that hold each version of a medical event.
-- uses: event_snapshots
WITH held AS (
    SELECT DISTINCT db_name, schema_name, medical_event_id, patient_id, service_date, code,
                    paid_cents, suffix, place, is_last
    FROM medical_events
    JOIN event_snapshots USING (db_name, schema_name, suffix)
    WHERE table_name = 'MEDICAL_EVENTS'
),
runs AS (
    SELECT *, place - row_number() OVER (
                  PARTITION BY db_name, schema_name, medical_event_id, patient_id, service_date,
                               code, paid_cents
                  ORDER BY place) AS run
    FROM held
)
SELECT db_name, schema_name, medical_event_id, patient_id, service_date, code, paid_cents,
       arg_min(suffix, place) AS first_suffix, arg_max(suffix, place) AS last_suffix,
       count(*)::INT AS releases, bool_or(is_last) AS is_current
FROM runs
GROUP BY db_name, schema_name, medical_event_id, patient_id, service_date, code, paid_cents, run
