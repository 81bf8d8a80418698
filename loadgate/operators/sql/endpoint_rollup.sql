-- Per suite and endpoint template: samples, p90, error %.
WITH v AS (SELECT DISTINCT * FROM request_samples WHERE start_ms IS NOT NULL AND elapsed_ms IS NOT NULL AND success IS NOT NULL),
p AS (SELECT suite, elapsed_ms, success,
             CASE WHEN strpos(url, '://') > 0 THEN coalesce(regexp_extract(url, '^.*?://[^/]*(/.*)?$', 1), '') ELSE url END AS path
      FROM v WHERE url IS NOT NULL),
q AS (SELECT suite, elapsed_ms, success, split_part(path, '?', 1) AS path FROM p),
t AS (SELECT suite, elapsed_ms, success,
             array_to_string(list_transform(string_split(path, '/'), lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{id}' ELSE x END), '/') AS template
      FROM q)
SELECT suite, CASE WHEN template = '' THEN '/' ELSE template END AS template, count(*) AS samples,
       CAST(quantile_disc(elapsed_ms, 0.90) AS DOUBLE) AS p90_ms,
       100.0 * count(*) FILTER (WHERE NOT success) / count(*) AS error_pct
FROM t GROUP BY 1, 2
