SELECT *
FROM security_parameter_log
WHERE parameter_id = 20 AND coalesce(valid_to >= DATE '2025-03-14', true)
