WITH r AS (SELECT DISTINCT hub_id, dataset_id, version, published_at FROM published_versions),
k AS (SELECT r.*, EXISTS (SELECT 1 FROM dataset_versions v WHERE v.hub_id = r.hub_id
                          AND v.dataset_id = r.dataset_id AND v.version = r.version) AS known FROM r),
f AS (SELECT k.*, min(published_at) FILTER (WHERE known)
                    OVER (PARTITION BY hub_id, dataset_id, version) AS first_at FROM k),
d AS (SELECT f.*, CASE WHEN NOT known THEN 'unknown_version'
                       WHEN published_at > first_at THEN 'already_published' END AS reason FROM f),
c AS (SELECT hub_id, dataset_id, version, published_at
      FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                         ORDER BY published_at DESC, version DESC) AS rn
            FROM d WHERE reason IS NULL) WHERE rn = 1)
SELECT d.hub_id, d.dataset_id, d.version, d.published_at, d.reason IS NULL AS accepted, d.reason,
       c.version IS NOT NULL AS is_current
FROM d LEFT JOIN c ON c.hub_id = d.hub_id AND c.dataset_id = d.dataset_id AND c.version = d.version
                  AND c.published_at = d.published_at
