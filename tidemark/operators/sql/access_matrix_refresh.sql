WITH m AS (SELECT DISTINCT team_id, user_id FROM team_members
           WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM users)),
r AS (SELECT team_id, hub_id, list_position(['none', 'reader', 'writer', 'admin'], access_level) - 1 AS rank
      FROM (SELECT *, row_number() OVER (PARTITION BY team_id, hub_id ORDER BY created_at DESC, id DESC) AS rn
            FROM team_roles WHERE access_level IN ('none', 'reader', 'writer', 'admin'))
      WHERE rn = 1),
a AS (SELECT m.user_id, r.hub_id, max(r.rank)::INT AS rank FROM m JOIN r ON r.team_id = m.team_id GROUP BY ALL)
SELECT user_id, hub_id, ['none', 'reader', 'writer', 'admin'][rank + 1] AS access_level, rank,
       rank >= 1 AS can_read, rank >= 2 AS can_write
FROM a
