SELECT security_id, arg_max(price_lc, value_date) AS last_price,
       last_price / arg_max(price_lc, value_date) FILTER (dated <= '2025-03-07') - 1 AS change_week,
       last_price / arg_max(price_lc, value_date) FILTER (dated <= '2025-02-14') - 1 AS change_month,
       last_price / arg_max(price_lc, value_date) FILTER (dated <= '2024-12-31') - 1 AS change_ytd,
       last_price / arg_max(price_lc, value_date) FILTER (dated <= '2024-03-14') - 1 AS change_year,
       max(price_lc) FILTER (dated > '2024-03-14') AS high_year,
       min(price_lc) FILTER (dated > '2024-03-14') AS low_year
FROM (SELECT *, value_date::DATE AS dated FROM security_prices)
WHERE price_lc > 0 AND dated <= '2025-03-14'
GROUP BY security_id
