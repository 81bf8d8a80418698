-- Planned and actual share of requests per run and label.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
p AS (SELECT run_id, label, sum(weight) AS w FROM planned_requests WHERE enabled GROUP BY ALL),
s AS (SELECT run_id, label, count(*) AS n FROM v WHERE run_id IN (SELECT run_id FROM p) GROUP BY ALL),
j AS (SELECT coalesce(p.run_id, s.run_id) AS run_id, coalesce(p.label, s.label) AS label, p.w, s.n
      FROM p FULL JOIN s ON p.run_id = s.run_id AND p.label IS NOT DISTINCT FROM s.label)
SELECT run_id, label, 100.0 * coalesce(w, 0) / nullif(sum(w) OVER r, 0) AS planned_pct,
       CAST(coalesce(n, 0) AS BIGINT) AS samples, 100.0 * coalesce(n, 0) / nullif(sum(n) OVER r, 0) AS actual_pct,
       CASE WHEN w IS NULL THEN 'unplanned' WHEN n IS NULL THEN 'missing' ELSE 'covered' END AS coverage
FROM j WINDOW r AS (PARTITION BY run_id)
