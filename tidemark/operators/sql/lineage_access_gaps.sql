WITH e AS (SELECT DISTINCT * FROM dependencies WHERE parent_hub_id <> child_hub_id),
r AS (SELECT r.team_id, r.hub_id, r.access_level
      FROM (SELECT *, row_number() OVER (PARTITION BY team_id, hub_id ORDER BY created_at DESC, id DESC) AS rn
            FROM team_roles WHERE access_level IN ('none', 'reader', 'writer', 'admin')) r
      JOIN hubs h ON h.id = r.hub_id
      WHERE rn = 1)
SELECT e.*, h.team_id AS child_team_id, r.access_level AS parent_access_level
FROM e JOIN hubs h ON h.id = e.child_hub_id
LEFT JOIN r ON r.team_id = h.team_id AND r.hub_id = e.parent_hub_id
WHERE r.access_level IS NULL OR r.access_level = 'none'
