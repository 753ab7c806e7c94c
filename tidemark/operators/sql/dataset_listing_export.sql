WITH cur AS (
  SELECT hub_id, dataset_id, version, published_at
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions)
  WHERE rn = 1)
SELECT d.hub_id, h.name AS hub_name, d.id, d.name, c.version, d.created_at, c.published_at
FROM datasets d
LEFT JOIN cur c ON c.hub_id = d.hub_id AND c.dataset_id = d.id
LEFT JOIN hubs h ON h.id = d.hub_id
WHERE d.deleted_at IS NULL
