WITH cur AS (
  SELECT hub_id, dataset_id, version
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions)
  WHERE rn = 1)
SELECT v.hub_id, v.dataset_id, v.version, b.module, v.path, v.description, v.created_at,
       c.version IS NOT NULL AS published
FROM dataset_versions v
JOIN (VALUES (1, 'backends.fs'), (2, 'backends.s3')) b(id, module) ON b.id = v.backend_id
LEFT JOIN cur c ON c.hub_id = v.hub_id AND c.dataset_id = v.dataset_id AND c.version = v.version
