SELECT c.id,
  CASE c.connector_id
    WHEN 1 THEN chr(10) || 'psql -h ''localhost'' -d ''default'' -U ''postgres'' -c ''SELECT * FROM '
                || coalesce(c.path, '') || ''''
    WHEN 2 THEN chr(10) || 'mysql -h ''localhost'' -u ''mysql'' -p -e ''SELECT * FROM '
                || coalesce(c.path, '') || ''' default'
  END AS connection
FROM (SELECT unnest(connections) AS c FROM datasets)
WHERE c.connector_id IN (1, 2)
