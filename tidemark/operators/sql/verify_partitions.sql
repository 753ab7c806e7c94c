WITH d AS (SELECT DISTINCT regexp_replace(path, '(.)/$', '\1') AS dir FROM lake_listing WHERE is_dir)
SELECT p.id, p.path, CASE WHEN d.dir IS NOT NULL THEN 'ok' ELSE 'error' END AS status
FROM (SELECT DISTINCT id, path FROM dataset_partitions
      WHERE deleted_at IS NULL AND path IS NOT NULL AND hub_id IS NOT NULL AND dataset_id IS NOT NULL
        AND version IS NOT NULL) p
LEFT JOIN d ON d.dir = regexp_replace(p.path, '(.)/$', '\1')
