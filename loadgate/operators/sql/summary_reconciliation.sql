-- Summary sample counts against counts recomputed from the log, per run and label.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
s AS (SELECT run_id, label, samples FROM (SELECT *, row_number() OVER (PARTITION BY run_id, label ORDER BY seq DESC) AS r
      FROM run_summaries WHERE label <> 'Total') WHERE r = 1),
l AS (SELECT run_id, label, count(*) AS n FROM v WHERE label IS NOT NULL
      AND run_id IN (SELECT run_id FROM run_summaries) GROUP BY ALL)
SELECT coalesce(s.run_id, l.run_id) AS run_id, coalesce(s.label, l.label) AS label,
       s.samples AS samples_summary, coalesce(l.n, 0) AS samples_log, coalesce(l.n, 0) - s.samples AS difference,
       s.run_id IS NOT NULL AS in_summary, l.run_id IS NOT NULL AS in_log
FROM s FULL OUTER JOIN l ON s.run_id = l.run_id AND s.label = l.label
