SELECT parent_hub_id, child_hub_id, count(*) AS n_edges,
  count(DISTINCT parent_hub_id || ':' || parent_dataset_id || ':' || parent_version) AS n_parent_versions,
  count(DISTINCT child_hub_id || ':' || child_dataset_id || ':' || child_version) AS n_child_versions
FROM (SELECT DISTINCT * FROM dependencies WHERE parent_hub_id IS NOT NULL AND child_hub_id IS NOT NULL)
GROUP BY parent_hub_id, child_hub_id
