-- Per source: rows, NULL ids, rows and distinct ids that match no account.
WITH ids AS (
  SELECT 'event_log_a' AS source, user_id AS id FROM event_log_a
  UNION ALL SELECT 'event_log_b', user_id FROM event_log_b
  UNION ALL SELECT 'applications_a', "user".onlineUserId FROM applications_a
  UNION ALL SELECT 'applications_b', "user".onlineUserId FROM applications_b
  UNION ALL SELECT 'enrolments_a', online_user_id FROM enrolments_a
  UNION ALL SELECT 'enrolments_b', online_user_id FROM enrolments_b
  UNION ALL SELECT 'card_registry', user_id FROM card_registry
)
SELECT source,
       count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT _id FROM accounts)) AS orphan_rows,
       count(DISTINCT id) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT _id FROM accounts)) AS orphan_ids
FROM ids
GROUP BY source
