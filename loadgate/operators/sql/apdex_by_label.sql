-- Apdex per run and label with thresholds 500 and 1500 ms.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label, count(*) AS samples,
       count(*) FILTER (WHERE success AND elapsed_ms <= 500) AS satisfied,
       count(*) FILTER (WHERE success AND elapsed_ms > 500 AND elapsed_ms <= 1500) AS tolerating,
       (count(*) FILTER (WHERE success AND elapsed_ms <= 500)
        + count(*) FILTER (WHERE success AND elapsed_ms > 500 AND elapsed_ms <= 1500) / 2.0) / count(*) AS apdex
FROM v GROUP BY ALL
