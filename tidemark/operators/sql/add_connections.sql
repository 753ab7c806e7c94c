SELECT c.id, hub_id, dataset_id,
       CASE WHEN coalesce(c.connector_id NOT IN (1, 2), true) THEN false
            WHEN c.path IS NULL OR c.path = '' THEN false ELSE true END AS accepted,
       CASE WHEN coalesce(c.connector_id NOT IN (1, 2), true) THEN 'unknown_connector'
            WHEN c.path IS NULL OR c.path = '' THEN 'invalid' END AS reason
FROM (SELECT hub_id, id AS dataset_id, unnest(connections) AS c FROM datasets)
