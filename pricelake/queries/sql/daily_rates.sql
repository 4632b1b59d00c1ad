-- Each security's latest non-null price of each date.
SELECT security_id, value_date::DATE AS value_day, arg_max(price_lc, value_date) AS rate
FROM security_prices
WHERE price_lc IS NOT NULL
GROUP BY ALL
