SELECT security_id, value_day, log_return,
       sqrt(list_reduce(
           list(log_return ** 2) OVER (PARTITION BY security_id ORDER BY value_day),
           lambda variance, square: 0.94 * variance + 0.06 * square
       )) AS volatility
FROM (SELECT *, ln(close_price / previous_close) AS log_return FROM {{daily_closes}})
WHERE log_return IS NOT NULL
