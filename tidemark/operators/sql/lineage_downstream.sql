WITH RECURSIVE e AS (SELECT DISTINCT * FROM dependencies),
roots AS (SELECT DISTINCT ON (hub_id) hub_id AS root_hub_id, dataset_id AS root_dataset_id, version AS root_version
          FROM published_versions WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
          ORDER BY hub_id, published_at DESC NULLS LAST, dataset_id DESC, version DESC),
walk(root_hub_id, root_dataset_id, root_version, parent_hub_id, parent_dataset_id, parent_version,
     child_hub_id, child_dataset_id, child_version) AS (
  SELECT r.*, e.* FROM roots r JOIN e
    ON e.parent_hub_id = r.root_hub_id AND e.parent_dataset_id = r.root_dataset_id
   AND e.parent_version = r.root_version
  UNION
  SELECT w.root_hub_id, w.root_dataset_id, w.root_version, e.*
  FROM walk w JOIN e ON e.parent_hub_id = w.child_hub_id AND e.parent_dataset_id = w.child_dataset_id
   AND e.parent_version = w.child_version)
SELECT * FROM walk
