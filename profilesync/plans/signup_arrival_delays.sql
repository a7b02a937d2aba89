-- Signup events per arrival-delay bucket and log, with the largest delay in whole seconds.
WITH d AS (
  SELECT 'event_log_a' AS log, epoch_us(server_upload_time) - epoch_us(event_time) AS us
  FROM event_log_a
  WHERE event_type IN ('signup_completed', 'scc_signup_completed', 'nbc_signup_completed', 'hh_signup_completed')
  UNION ALL
  SELECT 'event_log_b' AS log, epoch_us(server_upload_time) - epoch_us(event_time) AS us
  FROM event_log_b
  WHERE event_type = 'main_signup_join_completed'
)
SELECT log,
       CASE WHEN us < 0 THEN 'negative'
            WHEN us < 3600000000 THEN 'under_1h'
            WHEN us < 86400000000 THEN '1h_to_1d'
            WHEN us < 604800000000 THEN '1d_to_7d'
            ELSE 'over_7d' END AS bucket,
       count(*) AS events,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d
WHERE us IS NOT NULL
GROUP BY 1, 2
