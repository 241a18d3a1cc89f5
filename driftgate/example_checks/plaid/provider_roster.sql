-- Providers that the new release lists more than once. A percentage above 0 raises an alert.
WITH providers AS (
    SELECT count(*) AS listings
    FROM IDENTIFIER('{{DB}}.{{SCHEMA}}.PROVIDERS_{{REVIEW_SUFFIX}}')
    GROUP BY provider_id
)
SELECT 'PROVIDERS' AS table_name,
       count_if(listings > 1) AS repeated_providers,
       double(round(try_divide(100.0 * sum(if(listings > 1, listings, 0)), sum(listings)), 2))
           AS roster_duplicate_percentage
FROM providers
