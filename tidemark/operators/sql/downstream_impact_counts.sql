WITH RECURSIVE e AS (SELECT DISTINCT parent_hub_id, parent_dataset_id, parent_version,
                                     child_hub_id, child_dataset_id, child_version FROM dependencies),
v AS (SELECT DISTINCT hub_id, dataset_id, version FROM dataset_versions
      WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL),
reach(rh, rd, rv, h, d, n) AS (
  SELECT v.hub_id, v.dataset_id, v.version, e.child_hub_id, e.child_dataset_id, e.child_version
  FROM v JOIN e ON e.parent_hub_id = v.hub_id AND e.parent_dataset_id = v.dataset_id AND e.parent_version = v.version
  UNION
  SELECT r.rh, r.rd, r.rv, e.child_hub_id, e.child_dataset_id, e.child_version
  FROM reach r JOIN e ON e.parent_hub_id = r.h AND e.parent_dataset_id = r.d AND e.parent_version = r.n)
SELECT v.hub_id, v.dataset_id, v.version,
  (SELECT count(*) FROM (SELECT DISTINCT child_hub_id, child_dataset_id, child_version FROM e
   WHERE e.parent_hub_id = v.hub_id AND e.parent_dataset_id = v.dataset_id AND e.parent_version = v.version))
   AS n_children,
  (SELECT count(*) FROM reach r WHERE r.rh = v.hub_id AND r.rd = v.dataset_id AND r.rv = v.version
     AND NOT (r.h = v.hub_id AND r.d = v.dataset_id AND r.n = v.version)) AS n_downstream
FROM v
