-- Groups of identical log lines with two or more copies.
SELECT run_id, seq, count(*) AS copies FROM request_samples GROUP BY ALL HAVING count(*) > 1
