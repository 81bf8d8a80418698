-- Runs missing a log, a summary, an archive or a report artifact.
WITH f AS (
  SELECT r.run_id,
         r.run_id IN (SELECT run_id FROM request_samples) AS has_log,
         r.run_id IN (SELECT run_id FROM run_summaries) AS has_summary,
         r.run_id IN (SELECT split_part(path, '/', 3) FROM report_archives) AS has_archive,
         r.workflow_run_id IN (SELECT workflow_run_id FROM ci_artifacts WHERE name = 'html-report') AS has_report_artifact
  FROM test_runs r)
SELECT * FROM f WHERE NOT (has_log AND has_summary AND has_archive AND has_report_artifact)
