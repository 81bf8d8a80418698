-- Per suite, release tag and label, statistics pooled over the tag's runs.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT v.suite, t.release_tag, v.label, count(DISTINCT v.run_id) AS runs, count(*) AS samples,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct,
       CAST(quantile_disc(elapsed_ms, 0.90) AS DOUBLE) AS p90_ms
FROM v JOIN test_runs t ON t.run_id = v.run_id WHERE t.release_tag IS NOT NULL
GROUP BY ALL
