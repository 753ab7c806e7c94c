WITH cur AS (
  SELECT hub_id, dataset_id, version
  FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                     ORDER BY published_at DESC, version DESC) AS rn
        FROM published_versions)
  WHERE rn = 1)
SELECT p.hub_id, p.dataset_id, count(*) AS n_publications, count(DISTINCT p.version) AS n_versions_published,
       min(p.published_at) AS first_published_at, max(p.published_at) AS last_published_at,
       any_value(c.version) AS current_version
FROM published_versions p JOIN cur c ON c.hub_id = p.hub_id AND c.dataset_id = p.dataset_id
GROUP BY p.hub_id, p.dataset_id
