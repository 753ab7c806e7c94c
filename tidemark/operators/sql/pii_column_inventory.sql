WITH cur AS (
  SELECT hub_id, dataset_id, version
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions)
  WHERE rn = 1)
SELECT c.hub_id, h.name AS hub_name, c.dataset_id, d.name AS dataset_name, c.version,
       x.col.name AS column_name, x.col.type_id AS type_id, x.col.position AS position
FROM cur c
JOIN datasets d ON d.hub_id = c.hub_id AND d.id = c.dataset_id AND d.deleted_at IS NULL
JOIN (SELECT hub_id, dataset_id, version, unnest(columns) AS col FROM dataset_versions) x
  ON x.hub_id = c.hub_id AND x.dataset_id = c.dataset_id AND x.version = c.version
LEFT JOIN hubs h ON h.id = c.hub_id
WHERE coalesce(x.col.has_pii, false)
