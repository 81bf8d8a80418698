-- Summary objects that repeat a label.
SELECT object_key, min(run_id) AS run_id, label, count(*) AS rows, min(seq) AS first_seq,
       max(seq) AS last_seq
FROM run_summaries GROUP BY object_key, label HAVING count(*) > 1
