WITH cur AS (
  SELECT c.hub_id, c.dataset_id, c.version
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions) c
  JOIN datasets d ON d.hub_id = c.hub_id AND d.id = c.dataset_id AND d.deleted_at IS NULL
  WHERE rn = 1),
s AS (
  SELECT partition_id, status, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY partition_id ORDER BY updated_at DESC, report_id DESC) AS rn
        FROM status_reports WHERE status IN ('queued', 'ok', 'error', 'unknown'))
  WHERE rn = 1),
p AS (SELECT DISTINCT id, hub_id, dataset_id, version, end_time FROM dataset_partitions WHERE deleted_at IS NULL)
SELECT cur.hub_id, cur.dataset_id, cur.version,
  count(p.id) AS n_live_partitions, max(p.end_time) AS covered_until,
  count(p.id) FILTER (WHERE s.status = 'ok') AS n_ok,
  count(p.id) FILTER (WHERE p.id IS NOT NULL AND s.status IS NULL) AS n_unverified,
  max(s.updated_at) AS last_verified_at
FROM cur
LEFT JOIN p ON p.hub_id = cur.hub_id AND p.dataset_id = cur.dataset_id AND p.version = cur.version
LEFT JOIN s ON s.partition_id = p.id
GROUP BY cur.hub_id, cur.dataset_id, cur.version
