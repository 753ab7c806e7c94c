SELECT hub_id, dataset_id, version, backend_id, partition_keys, path FROM dataset_versions
