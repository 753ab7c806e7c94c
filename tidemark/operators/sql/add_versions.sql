WITH vk AS (SELECT DISTINCT hub_id, dataset_id, version FROM dataset_versions),
bad_parent AS (
  SELECT DISTINCT e.child_hub_id AS hub_id, e.child_dataset_id AS dataset_id, e.child_version AS version
  FROM dependencies e
  WHERE NOT EXISTS (SELECT 1 FROM vk WHERE vk.hub_id = e.parent_hub_id AND vk.dataset_id = e.parent_dataset_id
                    AND vk.version = e.parent_version)
     OR (e.parent_hub_id = e.child_hub_id AND e.parent_dataset_id = e.child_dataset_id
         AND e.parent_version = e.child_version)),
checked AS (
  SELECT v.hub_id, v.dataset_id, v.version, v.path, v.created_at,
    CASE
      WHEN NOT EXISTS (SELECT 1 FROM datasets d WHERE d.id = v.dataset_id AND d.hub_id = v.hub_id)
        THEN 'unknown_dataset'
      WHEN coalesce(v.backend_id NOT IN (1, 2), true) THEN 'unknown_backend'
      WHEN list_bool_or(list_transform(v.columns, lambda c: coalesce(c.type_id NOT IN (1, 2, 3), true)))
        THEN 'unknown_type'
      WHEN len(list_distinct(list_transform(v.columns, lambda c: c.name)))
           + CASE WHEN list_bool_or(list_transform(v.columns, lambda c: c.name IS NULL)) THEN 1 ELSE 0 END
           < len(v.columns) THEN 'repeated_column'
      WHEN EXISTS (SELECT 1 FROM bad_parent b WHERE b.hub_id = v.hub_id AND b.dataset_id = v.dataset_id
                   AND b.version = v.version) THEN 'unknown_parent'
    END AS reason
  FROM dataset_versions v)
SELECT hub_id, dataset_id, version, path, reason IS NULL AS accepted, reason,
  CASE WHEN reason IS NULL THEN row_number() OVER (PARTITION BY hub_id, dataset_id, reason IS NULL
                                                   ORDER BY created_at, version, path) END::INT AS new_version
FROM checked
