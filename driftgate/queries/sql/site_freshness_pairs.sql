-- The labelled dates of a site's checks, paired by kind.
-- uses: site_cells
WITH labelled AS (
    SELECT row_id, run_id, db_name, schema_name,
           upper(first(val ORDER BY cell_no) FILTER (name = 'TEST')) AS label,
           first(text ORDER BY cell_no) FILTER (name = 'RESULT') AS written
    FROM site_cells
    GROUP BY ALL
),
dated AS (
    SELECT *,
           CASE WHEN regexp_matches(written, '^\d{4}-\d{2}-\d{2}($|[ T])')
                    THEN try_strptime(written[:10], '%Y-%m-%d')
                WHEN regexp_full_match(written, '\d{8}') THEN try_strptime(written, '%Y%m%d')
                WHEN regexp_full_match(written, '\d{2}/\d{2}/\d{4}')
                    THEN try_strptime(written, '%m/%d/%Y') END::DATE AS day,
           CASE WHEN contains(label, 'NON_INPATIENT') AND contains(label, 'SERVICE_DATE')
                    THEN 'NON_INPATIENT SERVICE DATE'
                WHEN contains(label, 'INPATIENT') AND contains(label, 'DATE') THEN 'INPATIENT DATE'
                WHEN regexp_matches(label, 'SERVICE[_ ]LINE') AND contains(label, 'DATE')
                    THEN 'SERVICE LINE DATE'
                WHEN contains(label, 'FILL_DATE') THEN 'RX FILL DATE'
                WHEN contains(label, 'SERVICE_DATE') THEN 'SERVICE DATE' END AS bucket,
           CASE WHEN contains(label, 'LATEST') THEN 'latest'
                WHEN contains(label, 'PREVIOUS') THEN 'previous' END AS side
    FROM labelled
),
pairs AS (
    SELECT run_id, db_name, schema_name, bucket,
           arg_max(day, row_id) FILTER (side = 'latest') AS latest_date,
           arg_max(day, row_id) FILTER (side = 'previous') AS previous_date
    FROM dated
    WHERE year(day) > 0 AND bucket IS NOT NULL AND side IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN latest_date = previous_date THEN bucket || ' SAME → ' || latest_date END
              AS message
FROM pairs
