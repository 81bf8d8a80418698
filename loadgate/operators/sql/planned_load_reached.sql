-- Users planned and reached, when, and the most requests in flight: counted at each start.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
e AS (SELECT run_id, start_ms AS t, 1 AS d FROM v WHERE elapsed_ms > 0
      UNION ALL SELECT run_id, start_ms + elapsed_ms, -1 FROM v WHERE elapsed_ms > 0),
f AS (SELECT run_id, max(o) AS peak FROM (SELECT run_id, sum(d) OVER (PARTITION BY run_id ORDER BY t, d) AS o FROM e) GROUP BY run_id),
s AS (SELECT run_id, min(start_ms) AS first FROM v GROUP BY run_id)
SELECT t.run_id, t.users AS planned_users, (SELECT max(all_threads) FROM v WHERE v.run_id = t.run_id) AS peak_threads,
       (SELECT min(start_ms) FROM v WHERE v.run_id = t.run_id AND all_threads >= t.users) - s.first AS full_load_after_ms,
       CAST(coalesce(f.peak, 0) AS BIGINT) AS peak_in_flight
FROM test_runs t LEFT JOIN s USING (run_id) LEFT JOIN f USING (run_id)
