-- One row per run and batch; the last line is the one of the highest attempt.
SELECT run_id, batch_no, max(n_batches) AS n_batches, max(n_records) AS n_records,
       list_sort(list(DISTINCT attempt)) AS attempt_nos,
       bool_or(ok) AS delivered, bool_or(ok) FILTER (WHERE attempt = 1) AS first_ok,
       (max({'attempt': attempt, 'status': status}))['status'] AS final_status,
       (max({'attempt': attempt, 'detail': detail}))['detail'] AS final_detail,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM send_log
GROUP BY run_id, batch_no
