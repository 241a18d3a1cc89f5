-- Reasons to distrust a database's baseline.
-- uses: baseline_entries
SELECT db_name, warning, new_suffix, previous_suffix, previous_status
FROM (SELECT *, unnest(['SAME_RELEASE', 'NEWER', 'NEVER_LIVE', 'NOT_AS_REPORTED']) AS warning
      FROM baseline_entries)
WHERE CASE warning
          WHEN 'SAME_RELEASE' THEN new_suffix = previous_suffix
          WHEN 'NEWER' THEN previous_position < review_position
          WHEN 'NEVER_LIVE' THEN previous_status NOT IN ('LATEST', 'ARCHIVED')
          ELSE previous_position <> review_position + 1 END
