-- Per-label minute windows without late rows (start more than 120 s below the latest earlier start).
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
f AS (SELECT *, max(start_ms) OVER (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM v)
SELECT run_id, label, CAST(floor(start_ms / 60000) * 60000 AS BIGINT) AS window_start,
       count(*) AS samples, count(*) FILTER (WHERE NOT success) AS failures, max(elapsed_ms) AS max_ms
FROM f WHERE latest IS NULL OR start_ms >= latest - 120000
GROUP BY ALL
