WITH d AS (SELECT DISTINCT regexp_replace(path, '(.)/$', '\1') AS dir FROM lake_listing WHERE is_dir)
SELECT p.path, CASE WHEN d.dir IS NOT NULL THEN 'ok' ELSE 'error' END AS status
FROM (SELECT DISTINCT path FROM dataset_partitions WHERE path IS NOT NULL) p
LEFT JOIN d ON d.dir = regexp_replace(p.path, '(.)/$', '\1')
