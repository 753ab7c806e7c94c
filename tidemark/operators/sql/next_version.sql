SELECT d.hub_id, d.id, coalesce(max(v.version) + 1, 1)::INT AS next_version
FROM datasets d LEFT JOIN dataset_versions v ON v.hub_id = d.hub_id AND v.dataset_id = d.id
GROUP BY d.hub_id, d.id
