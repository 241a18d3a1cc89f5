-- Faulty spans of cover and gaps between them, found by comparing a patient's spans in pairs.
WITH delivered AS (
    SELECT db_name, schema_name, table_name, suffix, start_date,
           coalesce(end_date, DATE '99999-01-01') AS last_date,
           (db_name, schema_name, table_name, suffix) AS snapshot,
           CASE WHEN patient_id IS NOT NULL THEN [patient_id::VARCHAR]
                WHEN patient_token_1 || patient_token_2 IS NOT NULL
                THEN [patient_token_1, patient_token_2] END AS patient,
           CASE WHEN end_date < start_date THEN 'reversed'
                WHEN patient IS NULL OR start_date IS NULL THEN 'unchecked' END AS fault
    FROM reference_rows
    WHERE table_name IN ('PATIENT_ENROLLMENT', 'PATIENT_INSURANCE')
),
spans AS (
    SELECT snapshot, patient, start_date, last_date, count(*) AS copies
    FROM delivered WHERE fault IS NULL
    GROUP BY ALL
),
paired AS (
    SELECT snapshot, patient, s.start_date, s.last_date, s.copies,
           count(*) FILTER (o.start_date <= s.last_date AND s.start_date <= o.last_date) > 1
               AS is_overlapping,
           s.start_date - max(o.last_date) FILTER (
               (o.start_date, o.last_date) < (s.start_date, s.last_date)) - 1 AS uncovered
    FROM spans s JOIN spans o USING (snapshot, patient)
    GROUP BY snapshot, patient, s.start_date, s.last_date, s.copies
),
findings AS (
    SELECT snapshot, sum(copies) FILTER (copies > 1) AS repeats,
           count(*) FILTER (is_overlapping) AS overlapping,
           count(*) FILTER (uncovered > 0) AS breaks, sum(uncovered) FILTER (uncovered > 0) AS days
    FROM paired GROUP BY snapshot
)
SELECT db_name, schema_name, table_name, suffix, count(*) AS total_rows,
       count(*) FILTER (fault = 'reversed') AS reversed_rows,
       count(*) FILTER (fault = 'unchecked') AS unchecked_rows,
       coalesce(repeats, 0)::BIGINT AS repeated_rows, coalesce(overlapping, 0) AS overlapping_spans,
       coalesce(breaks, 0) AS gaps, coalesce(days, 0)::BIGINT AS gap_days
FROM delivered LEFT JOIN findings USING (snapshot)
GROUP BY ALL
