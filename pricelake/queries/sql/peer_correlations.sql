WITH moves AS (SELECT * FROM {{plausible_returns}} JOIN {{current_values}} USING (security_id))
SELECT a.security_id, b.security_id AS peer_id, subgroup, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM moves a JOIN moves b USING (subgroup, value_day)
WHERE a.security_id < b.security_id
GROUP BY ALL
HAVING common_days >= 20
   AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
