-- The daily rate of every configured term.
SELECT feed_id, months, value_day, rate
FROM terms
JOIN (SELECT name, max(security_id) AS security_id FROM security_master GROUP BY name) USING (name)
JOIN {{daily_rates}} USING (security_id)
