-- Logged batches with two or more attempts and no successful line.
WITH lines AS (SELECT DISTINCT * FROM send_log)
SELECT run_id, batch_no, max(n_records) AS n_records,
       arg_max(status, attempt) AS final_status,
       arg_max(detail, attempt) AS final_detail
FROM lines
GROUP BY run_id, batch_no
HAVING count(DISTINCT attempt) >= 2 AND NOT bool_or(ok)
