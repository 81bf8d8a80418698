-- Per run and active-thread count: samples, mean, p90, failures.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, all_threads, count(*) AS samples, avg(elapsed_ms) AS mean_ms,
       CAST(quantile_disc(elapsed_ms, 0.90) AS DOUBLE) AS p90_ms,
       count(*) FILTER (WHERE NOT success) AS failures
FROM v WHERE all_threads IS NOT NULL GROUP BY ALL
