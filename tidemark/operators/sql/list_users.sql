SELECT id, email, created_at FROM users
