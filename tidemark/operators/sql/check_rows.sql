SELECT DISTINCT * FROM (
SELECT 'users' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM users WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'users' AS "table", id AS row_key, 'email' AS "column", 'required' AS rule FROM users WHERE coalesce(email IS NULL, false)
UNION ALL
SELECT 'users' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM users WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'users' AS "table", id AS row_key, 'email' AS "column", 'length' AS rule FROM users WHERE coalesce(length(email) NOT BETWEEN 2 AND 1027, false)
UNION ALL
SELECT 'teams' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM teams WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'teams' AS "table", id AS row_key, 'name' AS "column", 'required' AS rule FROM teams WHERE coalesce(name IS NULL, false)
UNION ALL
SELECT 'teams' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM teams WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'teams' AS "table", id AS row_key, 'name' AS "column", 'length' AS rule FROM teams WHERE coalesce(length(name) NOT BETWEEN 2 AND 1027, false)
UNION ALL
SELECT 'hubs' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM hubs WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'hubs' AS "table", id AS row_key, 'team_id' AS "column", 'required' AS rule FROM hubs WHERE coalesce(team_id IS NULL, false)
UNION ALL
SELECT 'hubs' AS "table", id AS row_key, 'name' AS "column", 'required' AS rule FROM hubs WHERE coalesce(name IS NULL, false)
UNION ALL
SELECT 'hubs' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM hubs WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'hubs' AS "table", id AS row_key, 'name' AS "column", 'length' AS rule FROM hubs WHERE coalesce(length(name) NOT BETWEEN 2 AND 1027, false)
UNION ALL
SELECT 'team_roles' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM team_roles WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'team_roles' AS "table", id AS row_key, 'team_id' AS "column", 'required' AS rule FROM team_roles WHERE coalesce(team_id IS NULL, false)
UNION ALL
SELECT 'team_roles' AS "table", id AS row_key, 'hub_id' AS "column", 'required' AS rule FROM team_roles WHERE coalesce(hub_id IS NULL, false)
UNION ALL
SELECT 'team_roles' AS "table", id AS row_key, 'access_level' AS "column", 'required' AS rule FROM team_roles WHERE coalesce(access_level IS NULL, false)
UNION ALL
SELECT 'team_roles' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM team_roles WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'team_roles' AS "table", id AS row_key, 'access_level' AS "column", 'enum' AS rule FROM team_roles WHERE coalesce(access_level NOT IN ('none', 'reader', 'writer', 'admin'), false)
UNION ALL
SELECT 'team_members' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM team_members WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'team_members' AS "table", id AS row_key, 'team_id' AS "column", 'required' AS rule FROM team_members WHERE coalesce(team_id IS NULL, false)
UNION ALL
SELECT 'team_members' AS "table", id AS row_key, 'user_id' AS "column", 'required' AS rule FROM team_members WHERE coalesce(user_id IS NULL, false)
UNION ALL
SELECT 'team_members' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM team_members WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'team_members' AS "table", id AS row_key, 'deleted_at' AS "column", 'order' AS rule FROM team_members WHERE coalesce(deleted_at <= created_at, false)
UNION ALL
SELECT 'datasets' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM datasets WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'datasets' AS "table", id AS row_key, 'hub_id' AS "column", 'required' AS rule FROM datasets WHERE coalesce(hub_id IS NULL, false)
UNION ALL
SELECT 'datasets' AS "table", id AS row_key, 'name' AS "column", 'required' AS rule FROM datasets WHERE coalesce(name IS NULL, false)
UNION ALL
SELECT 'datasets' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM datasets WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'datasets' AS "table", id AS row_key, 'name' AS "column", 'length' AS rule FROM datasets WHERE coalesce(length(name) NOT BETWEEN 2 AND 1027, false)
UNION ALL
SELECT 'datasets' AS "table", id AS row_key, 'deleted_at' AS "column", 'order' AS rule FROM datasets WHERE coalesce(deleted_at <= created_at, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'hub_id' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(hub_id IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'dataset_id' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(dataset_id IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'version' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(version IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'backend_id' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(backend_id IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'partition_keys' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(partition_keys IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'path' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(path IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'description' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(description IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'is_overlapping' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(is_overlapping IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'created_at' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'columns' AS "column", 'required' AS rule FROM dataset_versions WHERE coalesce(columns IS NULL, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'version' AS "column", 'negative' AS rule FROM dataset_versions WHERE coalesce(version < 0, false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'columns.name' AS "column", 'length' AS rule FROM dataset_versions WHERE coalesce(list_bool_or(list_transform(columns, lambda c: length(c.name) NOT BETWEEN 1 AND 1027)), false)
UNION ALL
SELECT 'dataset_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'columns.position' AS "column", 'negative' AS rule FROM dataset_versions WHERE coalesce(list_bool_or(list_transform(columns, lambda c: c.position < 0)), false)
UNION ALL
SELECT 'published_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'hub_id' AS "column", 'required' AS rule FROM published_versions WHERE coalesce(hub_id IS NULL, false)
UNION ALL
SELECT 'published_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'dataset_id' AS "column", 'required' AS rule FROM published_versions WHERE coalesce(dataset_id IS NULL, false)
UNION ALL
SELECT 'published_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'version' AS "column", 'required' AS rule FROM published_versions WHERE coalesce(version IS NULL, false)
UNION ALL
SELECT 'published_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'published_at' AS "column", 'required' AS rule FROM published_versions WHERE coalesce(published_at IS NULL, false)
UNION ALL
SELECT 'published_versions' AS "table", hub_id || ':' || dataset_id || ':' || version AS row_key, 'version' AS "column", 'negative' AS rule FROM published_versions WHERE coalesce(version < 0, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'id' AS "column", 'required' AS rule FROM dataset_partitions WHERE coalesce(id IS NULL, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'path' AS "column", 'required' AS rule FROM dataset_partitions WHERE coalesce(path IS NULL, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'created_at' AS "column", 'required' AS rule FROM dataset_partitions WHERE coalesce(created_at IS NULL, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'deleted_at' AS "column", 'order' AS rule FROM dataset_partitions WHERE coalesce(deleted_at <= created_at, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'version' AS "column", 'negative' AS rule FROM dataset_partitions WHERE coalesce(version < 0, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'row_count' AS "column", 'negative' AS rule FROM dataset_partitions WHERE coalesce(row_count < 0, false)
UNION ALL
SELECT 'dataset_partitions' AS "table", id AS row_key, 'end_time' AS "column", 'time' AS rule FROM dataset_partitions WHERE coalesce(end_time <= start_time, false)
UNION ALL
SELECT 'status_reports' AS "table", CAST(report_id AS VARCHAR) AS row_key, 'report_id' AS "column", 'required' AS rule FROM status_reports WHERE coalesce(report_id IS NULL, false)
UNION ALL
SELECT 'status_reports' AS "table", CAST(report_id AS VARCHAR) AS row_key, 'partition_id' AS "column", 'required' AS rule FROM status_reports WHERE coalesce(partition_id IS NULL, false)
UNION ALL
SELECT 'status_reports' AS "table", CAST(report_id AS VARCHAR) AS row_key, 'status' AS "column", 'required' AS rule FROM status_reports WHERE coalesce(status IS NULL, false)
UNION ALL
SELECT 'status_reports' AS "table", CAST(report_id AS VARCHAR) AS row_key, 'updated_at' AS "column", 'required' AS rule FROM status_reports WHERE coalesce(updated_at IS NULL, false)
UNION ALL
SELECT 'status_reports' AS "table", CAST(report_id AS VARCHAR) AS row_key, 'received_at' AS "column", 'required' AS rule FROM status_reports WHERE coalesce(received_at IS NULL, false)
UNION ALL
SELECT 'status_reports' AS "table", CAST(report_id AS VARCHAR) AS row_key, 'status' AS "column", 'enum' AS rule FROM status_reports WHERE coalesce(status NOT IN ('queued', 'ok', 'error', 'unknown'), false)
)
