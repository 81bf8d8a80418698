-- Change in mean response time since the previous run, split by label into latency and mix.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
o AS (SELECT suite, run_id, lag(run_id) OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS previous_run_id FROM test_runs),
l AS (SELECT run_id, label, count(*) AS n, avg(elapsed_ms) AS m FROM v GROUP BY ALL),
r AS (SELECT run_id, count(*) AS n, avg(elapsed_ms) AS m FROM v GROUP BY ALL),
k AS (SELECT DISTINCT o.*, l.label FROM o JOIN l ON l.run_id IN (o.run_id, o.previous_run_id)),
j AS (SELECT k.*, coalesce(p.n, 0) AS n0, coalesce(c.n, 0) AS n1, coalesce(p.m, c.m) AS m0, coalesce(c.m, p.m) AS m1,
             coalesce(p.n, 0) / rp.n AS s0, coalesce(c.n, 0) / rc.n AS s1, rp.m AS r0, rc.m AS r1
      FROM k JOIN r rc ON rc.run_id = k.run_id JOIN r rp ON rp.run_id = k.previous_run_id
      LEFT JOIN l c ON c.run_id = k.run_id AND c.label IS NOT DISTINCT FROM k.label
      LEFT JOIN l p ON p.run_id = k.previous_run_id AND p.label IS NOT DISTINCT FROM k.label)
SELECT suite, run_id, previous_run_id, label, n0 AS samples_previous, n1 AS samples_current,
       (s0 + s1) / 2 * (m1 - m0) AS latency_effect_ms, (s1 - s0) * ((m0 + m1) / 2 - (r0 + r1) / 2) AS mix_effect_ms,
       r1 - r0 AS run_change_ms
FROM j
