-- Labels added or dropped between each run and its suite's previous run.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
l AS (SELECT DISTINCT run_id, label FROM v WHERE label IS NOT NULL),
p AS (SELECT suite, run_id, lag(run_id) OVER (PARTITION BY suite ORDER BY triggered_at, run_id DESC) AS previous_run_id FROM test_runs)
SELECT p.suite, p.run_id, p.previous_run_id, l.label, 'added' AS change
FROM p JOIN l ON l.run_id = p.run_id
WHERE p.previous_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.run_id = p.previous_run_id AND l2.label = l.label)
UNION ALL
SELECT p.suite, p.run_id, p.previous_run_id, l.label, 'dropped' AS change
FROM p JOIN l ON l.run_id = p.previous_run_id
WHERE NOT EXISTS (SELECT 1 FROM l l2 WHERE l2.run_id = p.run_id AND l2.label = l.label)
