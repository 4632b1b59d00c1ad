SELECT *, row_number() OVER (ORDER BY name NULLS FIRST, security_id) AS export_position
FROM security_master
WHERE is_active
