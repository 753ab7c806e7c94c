SELECT k.hub_id, k.dataset_id, h.name AS hub_name, h.team_id, t.name AS team_name, d.name AS dataset_name
FROM (SELECT DISTINCT hub_id, dataset_id FROM dataset_partitions
      WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL) k
LEFT JOIN hubs h ON h.id = k.hub_id
LEFT JOIN teams t ON t.id = h.team_id
LEFT JOIN datasets d ON d.id = k.dataset_id AND d.hub_id = k.hub_id
