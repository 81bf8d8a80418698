-- Per run: report artifacts, unexpired ones, the newest, and stored archives.
WITH a AS (SELECT workflow_run_id, count(*) AS report_artifacts, count(*) FILTER (WHERE NOT expired) AS unexpired,
                  arg_max(artifact_id, (created_at, artifact_id)) AS newest_artifact_id
           FROM ci_artifacts WHERE name = 'html-report' GROUP BY 1),
z AS (SELECT split_part(path, '/', 3) AS run_id, count(*) AS archives FROM report_archives GROUP BY 1)
SELECT r.run_id, coalesce(a.report_artifacts, 0) AS report_artifacts, coalesce(a.unexpired, 0) AS unexpired,
       a.newest_artifact_id, coalesce(z.archives, 0) AS archives
FROM test_runs r LEFT JOIN a ON a.workflow_run_id = r.workflow_run_id LEFT JOIN z ON z.run_id = r.run_id
