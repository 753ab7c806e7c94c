SELECT h.id AS hub_id, h.name,
  (SELECT count(*) FROM datasets d WHERE d.hub_id = h.id AND d.deleted_at IS NULL) AS n_live_datasets,
  (SELECT count(*) FROM (SELECT DISTINCT hub_id, dataset_id, version FROM dataset_versions) v
   WHERE v.hub_id = h.id) AS n_versions,
  (SELECT count(DISTINCT id) FROM dataset_partitions p WHERE p.hub_id = h.id AND p.deleted_at IS NULL)
    AS n_live_partitions,
  (SELECT coalesce(sum(row_count), 0) FROM (SELECT DISTINCT ON (id) * FROM dataset_partitions ORDER BY id) p
   WHERE p.hub_id = h.id AND p.deleted_at IS NULL AND p.row_count >= 0)::BIGINT AS total_rows
FROM hubs h
