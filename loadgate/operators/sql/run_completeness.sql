-- Per registered run: header lines, other invalid lines, duplicate rows, valid samples.
WITH s AS (SELECT * FROM request_samples),
agg AS (SELECT run_id,
               count(*) FILTER (WHERE label = 'label' AND response_code = 'responseCode') AS header_lines,
               count(*) FILTER (WHERE (label = 'label' AND response_code = 'responseCode') IS NOT TRUE
                                  AND (start_ms IS NULL OR elapsed_ms IS NULL OR success IS NULL)) AS invalid_lines,
               count(*) AS n
        FROM s GROUP BY run_id),
d AS (SELECT run_id, count(*) AS distinct_rows,
             count(*) FILTER (WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL) AS valid_samples
      FROM (SELECT DISTINCT * FROM s) GROUP BY run_id)
SELECT r.run_id, r.outcome, coalesce(header_lines, 0) AS header_lines,
       coalesce(invalid_lines, 0) AS invalid_lines, coalesce(n - distinct_rows, 0) AS duplicate_rows,
       coalesce(valid_samples, 0) AS valid_samples
FROM test_runs r LEFT JOIN agg USING (run_id) LEFT JOIN d USING (run_id)
