-- Exact copies and re-uploads per event log.
WITH a AS (
  SELECT 'event_log_a' AS log, * FROM event_log_a
), b AS (
  SELECT 'event_log_b' AS log, * FROM event_log_b
), per_log AS (
  SELECT log,
         count(*) AS n_rows,
         count(DISTINCT insert_id) AS distinct_events,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM a)) AS exact_copies,
         (SELECT count(*) FROM (SELECT insert_id FROM a GROUP BY insert_id HAVING count(DISTINCT server_upload_time) > 1)) AS reuploaded_events,
         count(*) FILTER (WHERE event_type IN ('signup_completed', 'scc_signup_completed', 'nbc_signup_completed', 'hh_signup_completed'))
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM a WHERE event_type IN ('signup_completed', 'scc_signup_completed', 'nbc_signup_completed', 'hh_signup_completed'))) AS signup_rows_from_copies
  FROM a GROUP BY log
  UNION ALL
  SELECT log,
         count(*) AS n_rows,
         count(DISTINCT insert_id) AS distinct_events,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM b)) AS exact_copies,
         (SELECT count(*) FROM (SELECT insert_id FROM b GROUP BY insert_id HAVING count(DISTINCT server_upload_time) > 1)) AS reuploaded_events,
         count(*) FILTER (WHERE event_type = 'main_signup_join_completed')
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM b WHERE event_type = 'main_signup_join_completed')) AS signup_rows_from_copies
  FROM b GROUP BY log
)
SELECT log, n_rows, distinct_events, exact_copies, reuploaded_events, signup_rows_from_copies FROM per_log
