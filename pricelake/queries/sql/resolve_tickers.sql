SELECT s.security_id, t.parameter_value AS ticker, m.name
FROM {{live_parameters}} s
JOIN {{current_parameters}} t ON t.security_id = s.security_id AND t.parameter_id = 21
JOIN security_master m ON m.security_id = s.security_id
WHERE s.parameter_value = 'bar_feed'
