-- Token pairs grouped by all that they can reach through shared tokens.
-- uses: event_rows
WITH RECURSIVE pairs AS (
    SELECT DISTINCT patient_token_1, patient_token_2,
           '1:' || nullif(patient_token_1, '0000000000000000') AS one,
           '2:' || nullif(patient_token_2, '0000000000000000') AS two
    FROM event_rows
    WHERE coalesce(one, two) IS NOT NULL
),
links AS (
    SELECT one AS here, two AS there FROM pairs UNION SELECT two, one FROM pairs
),
reach(token, reached) AS (
    SELECT here, here FROM links WHERE here IS NOT NULL
    UNION
    SELECT token, there FROM reach JOIN links ON here = reached WHERE there IS NOT NULL
)
SELECT patient_token_1, patient_token_2, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_pairs
FROM pairs
JOIN (SELECT token, min(reached) AS group_id FROM reach GROUP BY token)
  ON token = coalesce(one, two)
