-- Per run, label and minute: samples, failures, error %.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL)
SELECT run_id, label, CAST(floor(start_ms / 60000) * 60000 AS BIGINT) AS minute_start,
       count(*) AS samples, count(*) FILTER (WHERE NOT success) AS failures,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct
FROM v GROUP BY ALL
