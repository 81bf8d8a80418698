-- Deviation of p90 between each run and the nearest earlier run of the same release and load.
WITH bad AS (SELECT run_id FROM run_summaries GROUP BY run_id, label HAVING count(*) > 1),
o AS (SELECT *, row_number() OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS n FROM test_runs),
pairs AS (SELECT b.suite, b.run_id, arg_max(a.run_id, a.n) AS earlier
          FROM o b JOIN o a ON a.suite = b.suite AND a.n < b.n AND a.release_tag = b.release_tag AND a.users = b.users
          GROUP BY b.suite, b.run_id),
p AS (SELECT run_id, label, p90_ms FROM run_summaries
      WHERE label <> 'Total' AND isfinite(p90_ms) AND p90_ms > 0 AND run_id NOT IN (FROM bad)),
d AS (SELECT pairs.suite, l.label, (e.p90_ms - l.p90_ms) / l.p90_ms * 100 AS d
      FROM pairs JOIN p l ON l.run_id = pairs.run_id JOIN p e ON e.run_id = pairs.earlier AND e.label = l.label)
SELECT suite, label, count(*) AS pairs, count(*) FILTER (WHERE d < -10) AS false_alarms,
       count(*) FILTER (WHERE d < -10) / count(*) AS false_alarm_rate, avg(abs(d)) AS mean_abs_deviation_pct
FROM d GROUP BY suite, label
