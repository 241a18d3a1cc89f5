-- The table names of each distinct manifest that has any, found by rewriting it as strict JSON.
WITH tokenized AS (
    SELECT table_info,
           regexp_extract_all(
               regexp_replace(table_info, '(?s)^\s*\((.*?),?\s*\)\s*$', '[\1]'),
               '(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|[^"'']+|.') AS tokens
    FROM (SELECT DISTINCT table_info FROM cohort_metadata)
),
requoted AS (
    SELECT table_info,
           array_to_string([
               CASE WHEN length(t) > 1 AND t[1] IN ('"', '''') AND contains(t, '''')
                    THEN '"' || array_to_string([
                             CASE c WHEN '\''' THEN '''' WHEN '"' THEN '\"' ELSE c END
                             FOR c IN regexp_extract_all(t[2:-2], '(?s)\\.|[^\\"]+|"')], '') || '"'
                    ELSE t END FOR t IN tokens], '') AS text,
           array_to_string([if(t[1] IN ('"', ''''), '0', t) FOR t IN tokens], '') AS skeleton
    FROM tokenized
),
documents AS (
    SELECT table_info,
           CASE WHEN json_valid(text) AND NOT regexp_matches(skeleton, '(?i),\s*[\]}]|nan|inf')
                THEN text ELSE 'null' END::JSON AS document
    FROM requoted
),
members AS (
    SELECT table_info,
           CASE json_type(document)
               WHEN 'OBJECT' THEN json_extract(document, '$.*')
               WHEN 'ARRAY' THEN json_extract(document, '$[*]')
               ELSE [document] END AS items
    FROM documents
)
SELECT table_info,
       [leaf ->> '$'
        FOR leaf IN flatten([if(json_type(item) = 'OBJECT', json_extract(item, '$.*'), [item])
                             FOR item IN items])
        IF json_type(leaf) = 'VARCHAR'] AS names
FROM members
