WITH cur AS (
  SELECT hub_id, dataset_id, version, published_at
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions)
  WHERE rn = 1)
SELECT c.hub_id, c.dataset_id, c.version, h.name AS hub_name, d.name AS dataset_name, c.published_at
FROM cur c JOIN hubs h ON h.id = c.hub_id JOIN datasets d ON d.id = c.dataset_id AND d.hub_id = c.hub_id
