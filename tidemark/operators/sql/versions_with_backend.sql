SELECT v.hub_id, v.dataset_id, v.version, v.partition_keys, b.module, v.path, v.description,
       v.is_overlapping, v.created_at
FROM dataset_versions v
JOIN (VALUES (1, 'backends.fs'), (2, 'backends.s3')) b(id, module) ON b.id = v.backend_id
