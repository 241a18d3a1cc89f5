-- Service lines with and without a header loaded within two hours.
WITH judged AS (
    SELECT db_name, schema_name, suffix,
           EXISTS (SELECT 1 FROM medical_headers h
                   WHERE h.db_name = l.db_name AND h.schema_name = l.schema_name
                     AND h.suffix = l.suffix AND h.encounter_key = l.encounter_key
                     AND abs(epoch_us(h.loaded_at) - epoch_us(l.loaded_at)) <= 7200000000) AS found
    FROM medical_service_lines l
)
SELECT db_name, schema_name, suffix,
       count(*) FILTER (found) AS matched_lines, count(*) FILTER (NOT found) AS unmatched_lines
FROM judged
GROUP BY ALL
