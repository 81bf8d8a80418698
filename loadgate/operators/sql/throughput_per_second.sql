-- Per run and epoch second: started requests, failures, mean latency.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, CAST(floor(start_ms / 1000) AS BIGINT) AS second, count(*) AS samples,
       count(*) FILTER (WHERE NOT success) AS failures, avg(elapsed_ms) AS mean_ms
FROM v GROUP BY ALL
