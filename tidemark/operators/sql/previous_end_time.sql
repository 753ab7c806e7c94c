WITH p AS (SELECT DISTINCT ON (id) * FROM dataset_partitions ORDER BY id)
SELECT hub_id, dataset_id, version, id, start_time, end_time,
  lag(end_time) OVER (PARTITION BY hub_id, dataset_id, version ORDER BY start_time ASC NULLS LAST, id)
    AS last_end_time
FROM p WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL
