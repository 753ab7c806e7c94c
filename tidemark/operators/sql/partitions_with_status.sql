WITH p AS (SELECT DISTINCT ON (id) * FROM dataset_partitions ORDER BY id),
s AS (
  SELECT partition_id, status, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY updated_at DESC, report_id DESC) AS rn
        FROM status_reports WHERE status IN ('queued', 'ok', 'error', 'unknown'))
  WHERE rn = 1)
SELECT p.id, p.hub_id, p.dataset_id, p.version, p.partition_values, p.path, p.row_count,
       p.start_time, p.end_time, p.created_at, coalesce(s.status, 'unknown') AS status, s.updated_at
FROM p LEFT JOIN s ON s.partition_id = p.id
WHERE p.hub_id IS NOT NULL AND p.dataset_id IS NOT NULL AND p.version IS NOT NULL
