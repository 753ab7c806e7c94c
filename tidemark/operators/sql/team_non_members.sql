SELECT t.id AS team_id, u.id, u.email, u.created_at
FROM teams t, users u
WHERE NOT EXISTS (SELECT 1 FROM team_members m
                  WHERE m.team_id = t.id AND m.user_id = u.id AND m.deleted_at IS NULL)
