-- Pairs of runs at the same time on one runner or against one host.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
s AS (SELECT run_id, runner, target_host, min(start_ms) AS a, max(start_ms + elapsed_ms) AS b
      FROM v JOIN test_runs USING (run_id) GROUP BY ALL)
SELECT x.run_id, y.run_id AS other_run_id, x.runner = y.runner AS same_runner, x.target_host = y.target_host AS same_host,
       least(x.b, y.b) - greatest(x.a, y.a) AS overlap_ms
FROM s x JOIN s y ON x.run_id < y.run_id AND (x.runner = y.runner OR x.target_host = y.target_host)
WHERE least(x.b, y.b) > greatest(x.a, y.a)
