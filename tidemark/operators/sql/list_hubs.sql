SELECT h.id, h.name, h.team_id, t.name AS team_name, h.created_at
FROM hubs h JOIN teams t ON t.id = h.team_id
