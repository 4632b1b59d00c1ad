WITH moves AS {{plausible_returns}}
SELECT s.security_id, count(*) AS pair_count,
       regr_intercept(s.daily_return, m.daily_return) AS alpha,
       regr_slope(s.daily_return, m.daily_return) AS beta,
       CASE WHEN count(DISTINCT s.daily_return) > 1
            THEN corr(s.daily_return, m.daily_return) ** 2 END AS r_squared
FROM moves s JOIN moves m USING (previous_day, value_day)
WHERE m.security_id = (SELECT max(security_id) FROM security_master WHERE main_id = 'IDX-BROAD')
  AND s.security_id <> m.security_id
GROUP BY s.security_id
HAVING pair_count >= 20 AND count(DISTINCT m.daily_return) > 1
