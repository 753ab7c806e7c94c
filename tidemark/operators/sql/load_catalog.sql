SELECT * FROM (VALUES
  ('teams', (SELECT count(*) FROM teams), 3),
  ('hubs', (SELECT count(*) FROM hubs), 4),
  ('team_roles', (SELECT count(*) FROM team_roles), 5),
  ('users', (SELECT count(*) FROM users), 3),
  ('team_members', (SELECT count(*) FROM team_members), 5),
  ('datasets', (SELECT count(*) FROM datasets), 6),
  ('dataset_versions', (SELECT count(*) FROM dataset_versions), 10),
  ('dependencies', (SELECT count(*) FROM dependencies), 6),
  ('published_versions', (SELECT count(*) FROM published_versions), 4),
  ('dataset_partitions', (SELECT count(*) FROM dataset_partitions), 11),
  ('status_reports', (SELECT count(*) FROM status_reports), 5),
  ('lake_listing', (SELECT count(*) FROM lake_listing), 4),
  ('types', 3, 2),
  ('backends', 2, 2),
  ('connectors', 2, 4)) t("table", rows, n_columns)
