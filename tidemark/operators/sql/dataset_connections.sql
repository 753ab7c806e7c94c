SELECT c.id, hub_id, dataset_id, c.connector_id, k.name AS connector_name, c.path, c.created_at
FROM (SELECT hub_id, id AS dataset_id, unnest(connections) AS c FROM datasets) x
JOIN (VALUES (1, 'Local Postgres'), (2, 'Local MySQL')) k(id, name) ON k.id = x.c.connector_id
