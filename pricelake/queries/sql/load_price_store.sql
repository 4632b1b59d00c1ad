SELECT value_date::DATE AS value_day, count(*) AS row_count,
       count(DISTINCT security_id) AS security_count, count(*) - count(price_lc) AS null_prices,
       min(value_date) AS first_time, max(value_date) AS last_time,
       min(price_lc) AS min_price, max(price_lc) AS max_price
FROM security_prices
GROUP BY value_day
