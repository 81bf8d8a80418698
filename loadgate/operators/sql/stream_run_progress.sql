-- Final per-run progress: samples, failures, server errors, last start, peak users.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, count(*) AS samples, count(*) FILTER (WHERE NOT success) AS failures,
       count(*) FILTER (WHERE response_code IN ('500','501','502','503')) AS server_errors,
       max(start_ms) AS last_start_ms, max(all_threads) AS peak_threads
FROM v GROUP BY run_id
