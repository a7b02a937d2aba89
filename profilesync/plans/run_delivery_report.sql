-- Per run: delivered, recovered, failed and never-sent batches and records.
WITH lines AS (SELECT DISTINCT * FROM send_log),
batches AS (
  SELECT run_id, batch_no, max(n_records) AS n_records, max(n_batches) AS n_batches,
         bool_or(ok) AS delivered,
         coalesce(bool_or(attempt = 1 AND ok), false) AS ok_first
  FROM lines GROUP BY run_id, batch_no
)
SELECT run_id,
       max(n_batches) AS n_batches,
       count(*) FILTER (WHERE delivered) AS batches_delivered,
       CAST(coalesce(sum(n_records) FILTER (WHERE delivered), 0) AS BIGINT) AS records_delivered,
       count(*) FILTER (WHERE delivered AND NOT ok_first) AS batches_recovered,
       CAST(coalesce(sum(n_records) FILTER (WHERE delivered AND NOT ok_first), 0) AS BIGINT) AS records_recovered,
       count(*) FILTER (WHERE NOT delivered) AS batches_failed,
       CAST(coalesce(sum(n_records) FILTER (WHERE NOT delivered), 0) AS BIGINT) AS records_failed,
       max(n_batches) - count(*) AS batches_unsent,
       count(*) FILTER (WHERE NOT delivered) = 0 AND max(n_batches) - count(*) = 0 AS complete
FROM batches
GROUP BY run_id
