SELECT 'users' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'teams' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM teams WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'hubs' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM hubs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'team_roles' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM team_roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'team_members' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM team_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'datasets' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM datasets WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dataset_partitions' AS "table", 'id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n FROM dataset_partitions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'teams' AS "table", 'name' AS rule, CAST(name AS VARCHAR) AS key, count(*) AS n FROM teams WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'hubs' AS "table", 'name' AS rule, CAST(name AS VARCHAR) AS key, count(*) AS n FROM hubs WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'dataset_versions' AS "table", 'hub_id,dataset_id,version' AS rule, CAST(hub_id AS VARCHAR) || '|' || CAST(dataset_id AS VARCHAR) || '|' || CAST(version AS VARCHAR) AS key, count(*) AS n FROM dataset_versions WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL GROUP BY hub_id, dataset_id, version HAVING count(*) > 1
UNION ALL
SELECT 'published_versions' AS "table", 'hub_id,dataset_id,version' AS rule, CAST(hub_id AS VARCHAR) || '|' || CAST(dataset_id AS VARCHAR) || '|' || CAST(version AS VARCHAR) AS key, count(*) AS n FROM published_versions WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL GROUP BY hub_id, dataset_id, version HAVING count(*) > 1
UNION ALL
SELECT 'dependencies' AS "table", 'parent_hub_id,parent_dataset_id,parent_version,child_hub_id,child_dataset_id,child_version' AS rule, CAST(parent_hub_id AS VARCHAR) || '|' || CAST(parent_dataset_id AS VARCHAR) || '|' || CAST(parent_version AS VARCHAR) || '|' || CAST(child_hub_id AS VARCHAR) || '|' || CAST(child_dataset_id AS VARCHAR) || '|' || CAST(child_version AS VARCHAR) AS key, count(*) AS n FROM dependencies WHERE parent_hub_id IS NOT NULL AND parent_dataset_id IS NOT NULL AND parent_version IS NOT NULL AND child_hub_id IS NOT NULL AND child_dataset_id IS NOT NULL AND child_version IS NOT NULL GROUP BY parent_hub_id, parent_dataset_id, parent_version, child_hub_id, child_dataset_id, child_version HAVING count(*) > 1
UNION ALL
SELECT 'columns' AS "table", 'hub_id,dataset_id,version,name' AS rule, CAST(hub_id AS VARCHAR) || '|' || CAST(dataset_id AS VARCHAR) || '|' || CAST(version AS VARCHAR) || '|' || CAST(name AS VARCHAR) AS key, count(*) AS n FROM (SELECT hub_id, dataset_id, version, unnest(columns).name AS name FROM dataset_versions) WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL AND name IS NOT NULL GROUP BY hub_id, dataset_id, version, name HAVING count(*) > 1
UNION ALL
SELECT 'team_members' AS "table", 'team_id,user_id' AS rule, CAST(team_id AS VARCHAR) || '|' || CAST(user_id AS VARCHAR) AS key, count(*) AS n FROM team_members WHERE team_id IS NOT NULL AND user_id IS NOT NULL AND deleted_at IS NULL GROUP BY team_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'datasets' AS "table", 'hub_id,name' AS rule, CAST(hub_id AS VARCHAR) || '|' || CAST(name AS VARCHAR) AS key, count(*) AS n FROM datasets WHERE hub_id IS NOT NULL AND name IS NOT NULL AND deleted_at IS NULL GROUP BY hub_id, name HAVING count(*) > 1
UNION ALL
SELECT 'dataset_partitions' AS "table", 'hub_id,dataset_id,version,path' AS rule, CAST(hub_id AS VARCHAR) || '|' || CAST(dataset_id AS VARCHAR) || '|' || CAST(version AS VARCHAR) || '|' || CAST(path AS VARCHAR) AS key, count(*) AS n FROM dataset_partitions WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL AND path IS NOT NULL AND deleted_at IS NULL GROUP BY hub_id, dataset_id, version, path HAVING count(*) > 1
UNION ALL
SELECT 'dataset_partitions' AS "table", 'hub_id,dataset_id,version,partition_values' AS rule, CAST(hub_id AS VARCHAR) || '|' || CAST(dataset_id AS VARCHAR) || '|' || CAST(version AS VARCHAR) || '|' || array_to_string(partition_values, ',') AS key, count(*) AS n FROM dataset_partitions WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL AND partition_values IS NOT NULL AND deleted_at IS NULL GROUP BY hub_id, dataset_id, version, partition_values HAVING count(*) > 1
