-- The bursts in which each snapshot's medical events were loaded.
WITH gaps AS (
    SELECT *, epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER in_order) AS pause
    FROM medical_events
    WHERE loaded_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY db_name, schema_name, suffix ORDER BY loaded_at)
),
sessions AS (
    SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000)
                  OVER (PARTITION BY db_name, schema_name, suffix ORDER BY loaded_at) AS session
    FROM gaps
)
SELECT db_name, schema_name, suffix, min(loaded_at) AS session_start, max(loaded_at) AS session_end,
       count(*) AS row_count, max(service_date) AS max_date
FROM sessions
GROUP BY db_name, schema_name, suffix, session
