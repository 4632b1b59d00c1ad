-- The daily returns that are not taken for data errors.
SELECT security_id, value_day, previous_day, daily_return
FROM {{daily_closes}}
WHERE daily_return BETWEEN -0.5 AND 0.5
