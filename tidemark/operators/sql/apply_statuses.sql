SELECT partition_id, status, updated_at, report_id
FROM (SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY report_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM status_reports)
      WHERE status IN ('queued', 'ok', 'error', 'unknown')
        AND partition_id IN (SELECT id FROM dataset_partitions WHERE id IS NOT NULL))
WHERE rn = 1
