-- Past volume alerts at other thresholds.
-- uses: volume_history
WITH judged AS (
    SELECT *, abs(row_delta_pct) > threshold AS by_rows,
              abs(patient_delta_pct) > threshold AS by_patients
    FROM (SELECT *, unnest([0.5, 1, 2, 3, 5, 10]::DOUBLE[]) AS threshold FROM volume_history)
    WHERE previous_suffix IS NOT NULL
)
SELECT table_name, threshold, count(*) AS comparisons,
       count(*) FILTER (by_rows) AS row_alerts,
       count(*) FILTER (by_patients) AS patient_alerts,
       count(*) FILTER (by_rows OR by_patients) AS any_alerts,
       count(DISTINCT (db_name, schema_name)) FILTER (by_rows OR by_patients) AS targets_alerted
FROM judged
GROUP BY ALL
