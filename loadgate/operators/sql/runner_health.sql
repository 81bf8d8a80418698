-- Per CI runner: aborted, resumed and restarted runs, runs without samples, duration ratio.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
h AS (SELECT run_id, count(*) FILTER (WHERE label = 'label' AND response_code = 'responseCode') AS header_lines
      FROM request_samples GROUP BY run_id),
c AS (SELECT run_id, count(*) AS valid_samples,
             (max(start_ms + elapsed_ms) - min(start_ms)) / 1000.0 AS observed_s FROM v GROUP BY run_id)
SELECT t.runner, count(*) AS runs,
       count(*) FILTER (WHERE t.outcome = 'aborted') AS aborted,
       count(*) FILTER (WHERE t.outcome = 'resumed') AS resumed,
       count(*) FILTER (WHERE h.header_lines > 0) AS restarted_logs,
       count(*) FILTER (WHERE coalesce(c.valid_samples, 0) = 0) AS runs_without_samples,
       avg(CASE WHEN t.ramp_up_s + t.duration_s > 0 THEN c.observed_s / (t.ramp_up_s + t.duration_s) END) AS mean_duration_ratio
FROM test_runs t LEFT JOIN h ON h.run_id = t.run_id LEFT JOIN c ON c.run_id = t.run_id
GROUP BY t.runner
