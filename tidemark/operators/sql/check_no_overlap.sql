WITH p AS (SELECT DISTINCT ON (id) * FROM dataset_partitions ORDER BY id),
t AS (SELECT hub_id, dataset_id, version, id, start_time,
        max(end_time) OVER (PARTITION BY hub_id, dataset_id, version ORDER BY start_time, id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
      FROM p
      WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL AND deleted_at IS NULL
        AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time),
bad AS (SELECT DISTINCT hub_id, dataset_id, version FROM t WHERE start_time < prior_end),
v AS (SELECT DISTINCT ON (hub_id, dataset_id, version) hub_id, dataset_id, version, is_overlapping
      FROM dataset_versions ORDER BY hub_id, dataset_id, version, created_at, path)
SELECT v.hub_id, v.dataset_id, v.version,
       v.is_overlapping OR NOT EXISTS (SELECT 1 FROM bad b WHERE b.hub_id = v.hub_id
         AND b.dataset_id = v.dataset_id AND b.version = v.version) AS passed
FROM v
