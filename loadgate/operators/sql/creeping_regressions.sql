-- For each stretch of steps that pass the latency limit, the two runs furthest beyond it.
WITH bad AS (SELECT run_id FROM run_summaries GROUP BY run_id, label HAVING count(*) > 1),
o AS (SELECT suite, run_id, row_number() OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS n FROM test_runs),
h AS (SELECT o.suite, s.label, s.run_id, s.p90_ms AS p, row_number() OVER (PARTITION BY o.suite, s.label ORDER BY o.n) AS k
      FROM run_summaries s JOIN o USING (run_id)
      WHERE s.label <> 'Total' AND isfinite(s.p90_ms) AND s.p90_ms > 0 AND s.run_id NOT IN (FROM bad)),
-- a pair belongs to one stretch if no step between its runs fails
bad_step AS (SELECT b.suite, b.label, b.k FROM h a JOIN h b ON a.suite = b.suite AND a.label = b.label AND b.k = a.k + 1
             WHERE (a.p - b.p) / b.p * 100 < -10),
pair AS (SELECT a.suite, a.label, a.run_id AS from_run_id, b.run_id AS to_run_id, a.k AS ka, b.k AS kb, a.p AS p90_from,
                b.p AS p90_to, (a.p - b.p) / b.p * 100 AS deviation_pct,
                (SELECT count(*) FROM bad_step f WHERE f.suite = a.suite AND f.label = a.label AND f.k <= a.k) AS stretch,
                (SELECT count(*) FROM bad_step f WHERE f.suite = a.suite AND f.label = a.label AND f.k <= b.k) AS stretch_b
         FROM h a JOIN h b ON a.suite = b.suite AND a.label = b.label AND a.k < b.k)
SELECT suite, label, from_run_id, to_run_id, CAST(kb - ka AS INT) AS steps, p90_from, p90_to, deviation_pct
FROM pair WHERE stretch = stretch_b AND deviation_pct < -10
QUALIFY row_number() OVER (PARTITION BY suite, label, stretch ORDER BY deviation_pct, kb, ka DESC) = 1
