-- Users whose signup rows name two or more distinct channels.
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
)
SELECT user_id,
       CAST(to_json(list_sort(list(DISTINCT business))) AS VARCHAR) AS channels,
       max(business) AS resolved,
       count(*) AS n_events
FROM signup
WHERE user_id IS NOT NULL AND business IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT business) >= 2
