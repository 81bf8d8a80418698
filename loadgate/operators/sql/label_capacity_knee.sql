-- Smallest number of users from which p90 grows by a larger factor than the users.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
c AS (SELECT run_id, label, all_threads AS n, quantile_disc(elapsed_ms, 0.9) AS p FROM v WHERE all_threads >= 1 GROUP BY ALL),
k AS (SELECT run_id, label, min(n) AS n FROM c a
      WHERE EXISTS (SELECT 1 FROM c b WHERE b.run_id = a.run_id AND b.label IS NOT DISTINCT FROM a.label AND b.n > a.n)
        AND NOT EXISTS (SELECT 1 FROM c b WHERE b.run_id = a.run_id AND b.label IS NOT DISTINCT FROM a.label AND b.n > a.n
                        AND b.p * a.n <= a.p * b.n) GROUP BY ALL),
m AS (SELECT run_id, label, max(n) AS n, arg_max(p, n) AS p FROM c GROUP BY ALL)
SELECT m.run_id, m.label, k.n AS knee_threads, CAST(c.p AS DOUBLE) AS knee_p90_ms, m.n AS max_threads, CAST(m.p AS DOUBLE) AS max_p90_ms
FROM m LEFT JOIN k ON k.run_id = m.run_id AND k.label IS NOT DISTINCT FROM m.label
LEFT JOIN c ON c.run_id = k.run_id AND c.label IS NOT DISTINCT FROM k.label AND c.n = k.n
