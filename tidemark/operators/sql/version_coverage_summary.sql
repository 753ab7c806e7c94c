WITH p AS (SELECT DISTINCT ON (id) * FROM dataset_partitions ORDER BY id)
SELECT hub_id, dataset_id, version,
  count(*) FILTER (WHERE deleted_at IS NULL) AS n_live,
  count(*) FILTER (WHERE deleted_at IS NOT NULL) AS n_deleted,
  count(*) FILTER (WHERE deleted_at IS NULL AND (start_time IS NULL OR end_time IS NULL)) AS n_without_times,
  coalesce(sum(row_count) FILTER (WHERE deleted_at IS NULL AND row_count >= 0), 0)::BIGINT AS total_rows,
  min(start_time) FILTER (WHERE deleted_at IS NULL) AS min_start,
  max(end_time) FILTER (WHERE deleted_at IS NULL) AS max_end
FROM p WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
GROUP BY ALL
