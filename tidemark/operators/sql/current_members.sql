SELECT m.team_id, m.user_id, u.email AS user_email, m.created_at
FROM (SELECT *, row_number() OVER (PARTITION BY team_id, user_id ORDER BY created_at DESC, id DESC) AS rn
      FROM team_members WHERE deleted_at IS NULL AND user_id IN (SELECT id FROM users)) m
JOIN users u ON u.id = m.user_id
WHERE m.rn = 1
