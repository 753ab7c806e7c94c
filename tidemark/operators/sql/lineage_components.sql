WITH RECURSIVE e AS (SELECT DISTINCT * FROM dependencies),
n AS (SELECT DISTINCT hub_id, dataset_id, version, hub_id || ':' || dataset_id || ':' || version AS key FROM (
        SELECT hub_id, dataset_id, version FROM dataset_versions
        UNION ALL SELECT parent_hub_id, parent_dataset_id, parent_version FROM e
        UNION ALL SELECT child_hub_id, child_dataset_id, child_version FROM e)
      WHERE hub_id IS NOT NULL AND dataset_id IS NOT NULL AND version IS NOT NULL),
l AS (SELECT parent_hub_id || ':' || parent_dataset_id || ':' || parent_version AS a,
             child_hub_id || ':' || child_dataset_id || ':' || child_version AS b FROM e),
u AS (SELECT a, b FROM l WHERE a <> b UNION SELECT b, a FROM l WHERE a <> b),
r(key, other) AS (SELECT key, key FROM n UNION SELECT r.key, u.b FROM r JOIN u ON u.a = r.other),
c AS (SELECT key, min(other COLLATE "C") AS component FROM r GROUP BY key)
SELECT n.hub_id, n.dataset_id, n.version, c.component,
       count(*) OVER (PARTITION BY c.component) AS component_size
FROM n JOIN c USING (key)
