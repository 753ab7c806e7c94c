WITH RECURSIVE e AS (SELECT DISTINCT * FROM dependencies),
roots AS (SELECT DISTINCT ON (hub_id) hub_id AS root_hub_id, dataset_id AS root_dataset_id, version AS root_version
          FROM published_versions WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
          ORDER BY hub_id, published_at DESC NULLS LAST, dataset_id DESC, version DESC),
down(root_hub_id, root_dataset_id, root_version, parent_hub_id, parent_dataset_id, parent_version,
     child_hub_id, child_dataset_id, child_version) AS (
  SELECT r.*, e.* FROM roots r JOIN e
    ON e.parent_hub_id = r.root_hub_id AND e.parent_dataset_id = r.root_dataset_id
   AND e.parent_version = r.root_version
  UNION
  SELECT w.root_hub_id, w.root_dataset_id, w.root_version, e.*
  FROM down w JOIN e ON e.parent_hub_id = w.child_hub_id AND e.parent_dataset_id = w.child_dataset_id
   AND e.parent_version = w.child_version)
,
up(root_hub_id, root_dataset_id, root_version, parent_hub_id, parent_dataset_id, parent_version,
     child_hub_id, child_dataset_id, child_version) AS (
  SELECT r.*, e.* FROM roots r JOIN e
    ON e.child_hub_id = r.root_hub_id AND e.child_dataset_id = r.root_dataset_id
   AND e.child_version = r.root_version
  UNION
  SELECT w.root_hub_id, w.root_dataset_id, w.root_version, e.*
  FROM up w JOIN e ON e.child_hub_id = w.parent_hub_id AND e.child_dataset_id = w.parent_dataset_id
   AND e.child_version = w.parent_version)
,
rows AS (SELECT *, 'down' AS direction FROM down UNION ALL SELECT *, 'up' AS direction FROM up),
names AS (SELECT d.hub_id, d.id AS dataset_id, h.name AS hub_name, d.name AS dataset_name
          FROM datasets d JOIN hubs h ON h.id = d.hub_id)
SELECT r.root_hub_id, r.root_dataset_id, r.root_version, r.direction,
  r.parent_hub_id || ':' || r.parent_dataset_id || ':' || r.parent_version AS parent_key,
  pn.hub_name AS parent_hub_name, pn.dataset_name AS parent_dataset_name,
  r.parent_hub_id = r.root_hub_id AS parent_is_same_hub,
  (r.parent_hub_id = r.root_hub_id AND r.parent_dataset_id = r.root_dataset_id AND r.parent_version = r.root_version)
    AS parent_is_selected,
  r.child_hub_id || ':' || r.child_dataset_id || ':' || r.child_version AS child_key,
  cn.hub_name AS child_hub_name, cn.dataset_name AS child_dataset_name,
  r.child_hub_id = r.root_hub_id AS child_is_same_hub,
  (r.child_hub_id = r.root_hub_id AND r.child_dataset_id = r.root_dataset_id AND r.child_version = r.root_version)
    AS child_is_selected,
  r.parent_hub_id, r.parent_version, r.child_hub_id, r.child_version
FROM rows r
JOIN names pn ON pn.hub_id = r.parent_hub_id AND pn.dataset_id = r.parent_dataset_id
JOIN names cn ON cn.hub_id = r.child_hub_id AND cn.dataset_id = r.child_dataset_id
