-- The new and the previous suffix of each running target, a row for each.
-- uses: release_gate
SELECT db_name, schema_name, profile, 'new' AS version, new_suffix AS suffix
FROM release_gate WHERE outcome = 'RUN'
UNION ALL
SELECT db_name, schema_name, profile, 'previous', previous_suffix
FROM release_gate WHERE outcome = 'RUN'
