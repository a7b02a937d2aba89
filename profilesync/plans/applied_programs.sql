-- Programs each user applied to, sorted, and the smallest tag.
SELECT external_id,
         CAST(to_json(list_sort(list_distinct(list(tag)))) AS VARCHAR) AS applied_business,
         min(tag) AS first_applied
  FROM (
    SELECT "user".onlineUserId AS external_id, 'kdt' AS tag FROM applications_a
    UNION ALL
    SELECT "user".onlineUserId AS external_id, 'hh' AS tag FROM applications_b
  ) t
  WHERE external_id IS NOT NULL
  GROUP BY external_id
