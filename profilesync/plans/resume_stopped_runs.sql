-- Planned batches (1 .. largest n_batches of the run) not yet delivered.
WITH lines AS (SELECT DISTINCT * FROM send_log),
runs AS (SELECT run_id, max(n_batches) AS n_batches FROM lines GROUP BY run_id),
planned AS (SELECT run_id, unnest(range(1, n_batches + 1)) AS batch_no FROM runs),
batches AS (
  SELECT run_id, batch_no, bool_or(ok) AS delivered,
         CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         arg_max(status, attempt) AS last_status
  FROM lines GROUP BY run_id, batch_no
)
SELECT p.run_id, p.batch_no, coalesce(b.attempts, 0) AS attempts, b.last_status
FROM planned p
LEFT JOIN batches b ON b.run_id = p.run_id AND b.batch_no = p.batch_no
WHERE b.delivered IS NULL OR NOT b.delivered
