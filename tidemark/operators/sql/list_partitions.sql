SELECT DISTINCT hub_id, dataset_id, version, id, path
FROM dataset_partitions
WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
