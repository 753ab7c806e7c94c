WITH cm AS (
  SELECT DISTINCT m.team_id, m.user_id FROM team_members m
  WHERE m.deleted_at IS NULL AND m.user_id IN (SELECT id FROM users)),
cr AS (
  SELECT r.team_id, r.hub_id, h.name AS hub_name, r.access_level
  FROM (SELECT *, row_number() OVER (PARTITION BY team_id, hub_id ORDER BY created_at DESC, id DESC) AS rn
        FROM team_roles WHERE access_level IN ('none', 'reader', 'writer', 'admin')) r
  JOIN hubs h ON h.id = r.hub_id WHERE rn = 1)
SELECT t.id, t.name,
  coalesce((SELECT list(user_id ORDER BY user_id) FROM cm WHERE cm.team_id = t.id), []) AS members,
  coalesce((SELECT list({'hub_id': hub_id, 'hub_name': hub_name, 'access_level': access_level}
                        ORDER BY hub_id, hub_name, access_level) FROM cr WHERE cr.team_id = t.id), []) AS roles,
  (SELECT count(*) FROM users u WHERE NOT EXISTS (
     SELECT 1 FROM team_members m WHERE m.team_id = t.id AND m.user_id = u.id AND m.deleted_at IS NULL))
    AS n_non_members
FROM teams t
