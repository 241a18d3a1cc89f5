-- The ten slices of each table whose row counts changed most.
-- uses: compared_rows
WITH slices AS (
    SELECT db_name, schema_name, table_name, dimensions,
           CASE WHEN contains(dimensions, 'feed') THEN feed END AS feed,
           CASE WHEN contains(dimensions, 'code') THEN code END AS code,
           CASE WHEN contains(dimensions, 'year') THEN year(business_date)::INT END AS year,
           count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (NOT is_new) AS previous_rows
    FROM (SELECT *, unnest(['feed', 'code', 'year', 'feed+code', 'feed+year', 'code+year'])
                        AS dimensions
          FROM compared_rows WHERE table_name <> 'MEDICAL_HEADERS')
    GROUP BY ALL
)
SELECT db_name, schema_name, table_name,
       row_number() OVER (
           PARTITION BY db_name, schema_name, table_name
           ORDER BY abs(new_rows - previous_rows) DESC, dimensions,
                    feed NULLS FIRST, code NULLS FIRST, year NULLS FIRST)::INT AS position,
       dimensions, feed, code, year, new_rows, previous_rows
FROM slices
WHERE new_rows <> previous_rows
QUALIFY position <= 10
