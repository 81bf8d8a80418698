-- Per workflow run, the first html-report artifact in newest-first order.
WITH a AS (SELECT *, row_number() OVER (PARTITION BY workflow_run_id ORDER BY created_at DESC, artifact_id DESC) AS r,
                  count(*) OVER (PARTITION BY workflow_run_id) AS candidates
           FROM ci_artifacts WHERE name = 'html-report')
SELECT workflow_run_id, artifact_id, created_at, expired, candidates FROM a WHERE r = 1
