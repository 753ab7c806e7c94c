SELECT DISTINCT * FROM (
SELECT 'team_members' AS "table", 'team_members.team_id' AS rule, id AS row_key FROM team_members
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL)
UNION ALL
SELECT 'team_members', 'team_members.user_id', id FROM team_members
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'hubs', 'hubs.team_id', id FROM hubs
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL)
UNION ALL
SELECT 'team_roles', 'team_roles.team_id', id FROM team_roles
  WHERE team_id IS NOT NULL AND team_id NOT IN (SELECT id FROM teams WHERE id IS NOT NULL)
UNION ALL
SELECT 'team_roles', 'team_roles.hub_id', id FROM team_roles
  WHERE hub_id IS NOT NULL AND hub_id NOT IN (SELECT id FROM hubs WHERE id IS NOT NULL)
UNION ALL
SELECT 'datasets', 'datasets.hub_id', id FROM datasets
  WHERE hub_id IS NOT NULL AND hub_id NOT IN (SELECT id FROM hubs WHERE id IS NOT NULL)
UNION ALL
SELECT 'dataset_versions', 'dataset_versions.hub_id,dataset_versions.dataset_id',
       hub_id || ':' || dataset_id || ':' || version FROM dataset_versions v
  WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM datasets d WHERE d.hub_id = v.hub_id AND d.id = v.dataset_id)
UNION ALL
SELECT 'dataset_versions', 'dataset_versions.backend_id', hub_id || ':' || dataset_id || ':' || version
  FROM dataset_versions WHERE backend_id IS NOT NULL AND backend_id NOT IN (1, 2)
UNION ALL
SELECT 'dataset_versions', 'dataset_versions.columns.type_id', hub_id || ':' || dataset_id || ':' || version
  FROM (SELECT hub_id, dataset_id, version, unnest(columns).type_id AS type_id FROM dataset_versions)
  WHERE type_id IS NOT NULL AND type_id NOT IN (1, 2, 3)
UNION ALL
SELECT 'datasets', 'datasets.connections.connector_id', id
  FROM (SELECT id, unnest(connections).connector_id AS connector_id FROM datasets)
  WHERE connector_id IS NOT NULL AND connector_id NOT IN (1, 2)
UNION ALL
SELECT 'dependencies', 'dependencies.parent_hub_id,dependencies.parent_dataset_id,dependencies.parent_version',
       concat_ws('|', parent_hub_id, parent_dataset_id, parent_version, child_hub_id, child_dataset_id, child_version)
  FROM dependencies e WHERE parent_hub_id IS NOT NULL AND parent_dataset_id IS NOT NULL AND parent_version IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dataset_versions v WHERE v.hub_id = e.parent_hub_id
                    AND v.dataset_id = e.parent_dataset_id AND v.version = e.parent_version)
UNION ALL
SELECT 'dependencies', 'dependencies.child_hub_id,dependencies.child_dataset_id,dependencies.child_version',
       concat_ws('|', parent_hub_id, parent_dataset_id, parent_version, child_hub_id, child_dataset_id, child_version)
  FROM dependencies e WHERE child_hub_id IS NOT NULL AND child_dataset_id IS NOT NULL AND child_version IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dataset_versions v WHERE v.hub_id = e.child_hub_id
                    AND v.dataset_id = e.child_dataset_id AND v.version = e.child_version)
UNION ALL
SELECT 'published_versions', 'published_versions.hub_id,published_versions.dataset_id,published_versions.version',
       hub_id || ':' || dataset_id || ':' || version
  FROM published_versions p WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dataset_versions v WHERE v.hub_id = p.hub_id
                    AND v.dataset_id = p.dataset_id AND v.version = p.version)
UNION ALL
SELECT 'dataset_partitions', 'dataset_partitions.hub_id,dataset_partitions.dataset_id,dataset_partitions.version', id
  FROM dataset_partitions p WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dataset_versions v WHERE v.hub_id = p.hub_id
                    AND v.dataset_id = p.dataset_id AND v.version = p.version)
UNION ALL
SELECT 'status_reports', 'status_reports.partition_id', CAST(report_id AS VARCHAR) FROM status_reports
  WHERE partition_id IS NOT NULL AND partition_id NOT IN (SELECT id FROM dataset_partitions WHERE id IS NOT NULL)
)
