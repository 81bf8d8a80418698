-- Bursts of at least three failures, each within 5 s of the previous failure.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
f AS (SELECT run_id, seq, start_ms, label,
             lag(start_ms) OVER (PARTITION BY run_id ORDER BY start_ms, seq) AS prev
      FROM v WHERE NOT success),
b AS (SELECT *, sum(CASE WHEN prev IS NULL OR start_ms - prev > 5000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY run_id ORDER BY start_ms, seq) AS burst FROM f)
SELECT run_id, min(start_ms) AS burst_start_ms, max(start_ms) AS burst_end_ms, count(*) AS failures,
       count(DISTINCT label) AS labels
FROM b GROUP BY run_id, burst HAVING count(*) >= 3
