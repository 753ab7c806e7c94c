SELECT partition_id, status, updated_at, report_id
FROM (SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY updated_at DESC, report_id DESC) AS rn
      FROM status_reports WHERE status IN ('queued', 'ok', 'error', 'unknown'))
WHERE rn = 1
