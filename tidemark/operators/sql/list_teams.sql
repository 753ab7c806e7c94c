SELECT id, name, created_at FROM teams
