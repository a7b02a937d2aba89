-- Every account's channel, falling back to the first applied program.
WITH signup AS (
  SELECT user_id,
         CASE event_type
           WHEN 'signup_completed' THEN NULLIF(CASE WHEN json_valid(event_properties) AND json_type(event_properties) = 'OBJECT'
                                               THEN json_extract_string(event_properties, '$.brand') END, '')
           WHEN 'scc_signup_completed' THEN 'sc'
           WHEN 'nbc_signup_completed' THEN 'kdt'
           WHEN 'hh_signup_completed' THEN 'hh'
         END AS business
  FROM event_log_a
  WHERE event_type IN ('signup_completed', 'scc_signup_completed', 'nbc_signup_completed', 'hh_signup_completed')
  UNION ALL
  SELECT user_id,
         NULLIF(CASE WHEN json_valid(event_properties) AND json_type(event_properties) = 'OBJECT'
                THEN json_extract_string(event_properties, '$.business') END, 'sc') AS business
  FROM event_log_b
  WHERE event_type = 'main_signup_join_completed'
), resolved AS (
  SELECT user_id, max(business) AS business FROM signup WHERE user_id IS NOT NULL GROUP BY user_id
), applied AS (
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
)
SELECT a._id AS external_id,
       coalesce(r.business, p.first_applied) AS business,
       coalesce(p.applied_business, '[]') AS applied_business
FROM accounts a
LEFT JOIN resolved r ON r.user_id = a._id
LEFT JOIN applied p ON p.external_id = a._id
