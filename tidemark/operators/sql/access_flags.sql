SELECT id, access_level,
  (list_position(['none', 'reader', 'writer', 'admin'], access_level) - 1)::INT AS rank,
  coalesce(list_position(['none', 'reader', 'writer', 'admin'], access_level) >= 2, false) AS can_read,
  coalesce(list_position(['none', 'reader', 'writer', 'admin'], access_level) >= 3, false) AS can_write
FROM team_roles
