WITH cur AS (
  SELECT hub_id, dataset_id, version
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions)
  WHERE rn = 1),
src AS (SELECT DISTINCT ON (hub_id, dataset_id, version) *
        FROM dataset_versions ORDER BY hub_id, dataset_id, version, created_at, path),
top AS (SELECT hub_id, dataset_id, max(version) AS top FROM dataset_versions GROUP BY ALL)
SELECT c.hub_id, c.dataset_id, c.version AS source_version, (t.top + 1)::INT AS new_version,
       s.backend_id, s.path, s.description, s.is_overlapping, []::VARCHAR[] AS partition_keys
FROM cur c
JOIN src s ON s.hub_id = c.hub_id AND s.dataset_id = c.dataset_id AND s.version = c.version
JOIN top t ON t.hub_id = c.hub_id AND t.dataset_id = c.dataset_id
