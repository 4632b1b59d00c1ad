SELECT security_id, value_day, close_price, daily_return,
       CASE WHEN count(close_price) OVER recent = 20 THEN avg(close_price) OVER recent END
           AS average_20,
       CASE WHEN count(daily_return) OVER recent = 20 THEN stddev_samp(daily_return) OVER recent END
           AS volatility_20
FROM {{daily_closes}}
WINDOW recent AS (PARTITION BY security_id ORDER BY value_day ROWS 19 PRECEDING)
