WITH m AS (SELECT DISTINCT team_id, user_id FROM team_members
           WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM users)),
r AS (SELECT team_id, hub_id, list_position(['none', 'reader', 'writer', 'admin'], access_level) - 1 AS rank
      FROM (SELECT *, row_number() OVER (PARTITION BY team_id, hub_id ORDER BY created_at DESC, id DESC) AS rn
            FROM team_roles WHERE access_level IN ('none', 'reader', 'writer', 'admin'))
      WHERE rn = 1),
a AS (SELECT m.user_id, r.hub_id, max(r.rank) AS rank FROM m JOIN r ON r.team_id = m.team_id GROUP BY ALL),
cur AS (SELECT hub_id, dataset_id, version
        FROM (SELECT *, row_number() OVER (PARTITION BY hub_id, dataset_id
                                           ORDER BY published_at DESC, version DESC) AS rn
              FROM published_versions) WHERE rn = 1),
pii AS (SELECT c.hub_id, count(DISTINCT c.dataset_id) AS n
        FROM cur c JOIN datasets d ON d.hub_id = c.hub_id AND d.id = c.dataset_id AND d.deleted_at IS NULL
        WHERE EXISTS (SELECT 1 FROM dataset_versions v
                      WHERE v.hub_id = c.hub_id AND v.dataset_id = c.dataset_id AND v.version = c.version
                        AND list_bool_or(list_transform(v.columns, lambda x: coalesce(x.has_pii, false))))
        GROUP BY c.hub_id)
SELECT a.user_id, a.hub_id, ['none', 'reader', 'writer', 'admin'][a.rank + 1] AS access_level,
       coalesce(pii.n, 0)::BIGINT AS n_pii_datasets
FROM a LEFT JOIN pii ON pii.hub_id = a.hub_id
WHERE a.rank >= 1
