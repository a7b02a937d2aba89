-- The first received row of each event and log.
WITH events AS (
  SELECT 'event_log_a' AS log, * FROM event_log_a UNION ALL BY NAME SELECT 'event_log_b' AS log, * FROM event_log_b
)
SELECT log, CAST(event_time AS DATE) AS event_day, insert_id, user_id, device_id, event_type, event_time,
       server_upload_time, session_id, analytics_id, event_properties
FROM events
QUALIFY row_number() OVER (PARTITION BY log, insert_id ORDER BY server_upload_time) = 1
