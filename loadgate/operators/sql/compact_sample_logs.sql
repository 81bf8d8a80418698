-- Valid samples counted by run, label, response code, success flag and duration.
SELECT run_id, label, response_code, success, elapsed_ms, count(*) AS samples, min(seq) AS first_seq,
       min(start_ms) AS first_start_ms, max(start_ms) + elapsed_ms AS last_end_ms,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(sent_bytes) AS BIGINT) AS sent_bytes
FROM (SELECT DISTINCT * FROM request_samples
      WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
GROUP BY run_id, label, response_code, success, elapsed_ms
