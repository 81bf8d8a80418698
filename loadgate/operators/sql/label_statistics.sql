-- Load-report statistics per run and label from the raw log.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label,
       count(*) AS samples,
       count(*) FILTER (WHERE NOT success) AS error_count,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct,
       sum(elapsed_ms) / count(*) AS mean_ms,
       CAST(min(elapsed_ms) AS DOUBLE) AS min_ms, CAST(max(elapsed_ms) AS DOUBLE) AS max_ms,
       CAST(quantile_disc(elapsed_ms, 0.90) AS DOUBLE) AS p90_ms,
       CAST(quantile_disc(elapsed_ms, 0.95) AS DOUBLE) AS p95_ms,
       CAST(quantile_disc(elapsed_ms, 0.99) AS DOUBLE) AS p99_ms,
       CASE WHEN max(start_ms + elapsed_ms) = min(start_ms) THEN NULL
            ELSE count(*) / ((max(start_ms + elapsed_ms) - min(start_ms)) / 1000.0) END AS throughput,
       CASE WHEN max(start_ms + elapsed_ms) = min(start_ms) THEN NULL
            ELSE sum(bytes) / 1024.0 / ((max(start_ms + elapsed_ms) - min(start_ms)) / 1000.0) END AS received_kb_s,
       CASE WHEN max(start_ms + elapsed_ms) = min(start_ms) THEN NULL
            ELSE sum(sent_bytes) / 1024.0 / ((max(start_ms + elapsed_ms) - min(start_ms)) / 1000.0) END AS sent_kb_s
FROM v GROUP BY run_id, label
