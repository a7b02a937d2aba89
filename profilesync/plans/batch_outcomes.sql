-- Final outcome of every logged batch; repeated lines count once.
WITH lines AS (SELECT DISTINCT * FROM send_log)
SELECT run_id, batch_no,
       CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
       bool_or(ok) AS delivered,
       max(attempt) AS final_attempt,
       arg_max(status, attempt) AS final_status,
       min(sent_at) AS first_sent_at,
       max(sent_at) AS last_sent_at
FROM lines
GROUP BY run_id, batch_no
