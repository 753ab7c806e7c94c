WITH v AS (SELECT DISTINCT ON (hub_id, dataset_id, version) hub_id, dataset_id, version, columns
           FROM dataset_versions ORDER BY hub_id, dataset_id, version, created_at, path),
pairs AS (SELECT hub_id, dataset_id, lag(version) OVER (PARTITION BY hub_id, dataset_id ORDER BY version) AS from_version,
                 version AS to_version FROM v),
c AS (SELECT hub_id, dataset_id, version, name AS column_name,
             arg_min(type_id, (position, ordinal)) AS type_id
      FROM (SELECT hub_id, dataset_id, version, c.name, c.type_id, c.position, ordinal
            FROM (SELECT hub_id, dataset_id, version, unnest(columns) AS c,
                         generate_subscripts(columns, 1) AS ordinal FROM v))
      WHERE name IS NOT NULL
      GROUP BY ALL),
o AS (SELECT p.*, c.column_name, c.type_id AS old_type_id FROM pairs p
      JOIN c ON c.hub_id = p.hub_id AND c.dataset_id = p.dataset_id AND c.version = p.from_version),
n AS (SELECT p.*, c.column_name, c.type_id AS new_type_id FROM pairs p
      JOIN c ON c.hub_id = p.hub_id AND c.dataset_id = p.dataset_id AND c.version = p.to_version
      WHERE p.from_version IS NOT NULL)
SELECT coalesce(o.hub_id, n.hub_id) AS hub_id, coalesce(o.dataset_id, n.dataset_id) AS dataset_id,
       coalesce(o.from_version, n.from_version) AS from_version, coalesce(o.to_version, n.to_version) AS to_version,
       coalesce(o.column_name, n.column_name) AS column_name,
       CASE WHEN o.column_name IS NULL THEN 'added' WHEN n.column_name IS NULL THEN 'removed'
            ELSE 'type_changed' END AS change,
       o.old_type_id, n.new_type_id
FROM o FULL OUTER JOIN n ON o.hub_id = n.hub_id AND o.dataset_id = n.dataset_id
  AND o.from_version = n.from_version AND o.to_version = n.to_version AND o.column_name = n.column_name
WHERE o.column_name IS NULL OR n.column_name IS NULL OR o.old_type_id IS DISTINCT FROM n.new_type_id
