WITH r AS (SELECT DISTINCT ON (report_id) * FROM status_reports ORDER BY report_id),
v AS (SELECT *, lag(status) OVER (PARTITION BY partition_id ORDER BY updated_at, report_id) AS prev
      FROM r WHERE status IN ('queued', 'ok', 'error', 'unknown'))
SELECT partition_id, count(*) AS n_reports,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> status) AS n_changes,
       count(*) FILTER (WHERE status = 'error') AS n_errors,
       min(updated_at) AS first_at, max(updated_at) AS last_at
FROM v GROUP BY partition_id
