SELECT hub_id, dataset_id, version, c.name, t.name AS type_name, c.position, c.description,
       c.is_nullable, c.is_unique, c.has_pii
FROM (SELECT hub_id, dataset_id, version, unnest(columns) AS c FROM dataset_versions) x
JOIN (VALUES (1, 'int'), (2, 'double'), (3, 'string')) t(id, name) ON t.id = x.c.type_id
