SELECT DISTINCT e.parent_hub_id AS hub_id, e.parent_dataset_id AS dataset_id, e.parent_version AS version,
  EXISTS (SELECT 1 FROM hubs h WHERE h.id = e.parent_hub_id) AS hub_found,
  EXISTS (SELECT 1 FROM datasets d WHERE d.id = e.parent_dataset_id AND d.hub_id = e.parent_hub_id) AS dataset_found,
  EXISTS (SELECT 1 FROM dataset_versions v WHERE v.hub_id = e.parent_hub_id AND v.dataset_id = e.parent_dataset_id
          AND v.version = e.parent_version) AS version_found
FROM dependencies e
