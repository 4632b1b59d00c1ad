SELECT feed_id, value_day, count(*)::INT AS term_count,
       regr_intercept(rate, ln(months / 12)) AS base_rate,
       regr_slope(rate, ln(months / 12)) AS slope,
       base_rate + slope * ln(7) AS rate_84
FROM {{daily_term_rates}}
WHERE months > 0
GROUP BY feed_id, value_day
HAVING term_count >= 3
