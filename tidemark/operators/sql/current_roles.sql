SELECT r.team_id, r.hub_id, h.name AS hub_name, r.access_level, r.created_at
FROM (SELECT *, row_number() OVER (PARTITION BY team_id, hub_id ORDER BY created_at DESC, id DESC) AS rn
      FROM team_roles WHERE access_level IN ('none', 'reader', 'writer', 'admin')) r
JOIN hubs h ON h.id = r.hub_id
WHERE r.rn = 1
