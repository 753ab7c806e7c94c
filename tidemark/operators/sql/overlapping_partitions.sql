WITH p AS (SELECT DISTINCT ON (id) * FROM dataset_partitions ORDER BY id),
t AS (SELECT hub_id, dataset_id, version, id, start_time,
        max(end_time) OVER (PARTITION BY hub_id, dataset_id, version ORDER BY start_time, id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
      FROM p
      WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL AND deleted_at IS NULL
        AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time)
SELECT * FROM t WHERE start_time < prior_end
