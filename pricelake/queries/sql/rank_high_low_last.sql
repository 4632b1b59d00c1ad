SELECT security_id, value_date, price_lc,
       row_number() OVER (one_day ORDER BY price_lc DESC NULLS LAST, value_date DESC)::INT AS rn_high,
       row_number() OVER (one_day ORDER BY price_lc ASC NULLS FIRST, value_date DESC)::INT AS rn_low,
       row_number() OVER (one_day ORDER BY value_date DESC)::INT AS rn_last,
       1 NOT IN (rn_high, rn_low, rn_last) AS would_remove
FROM security_prices
WINDOW one_day AS (PARTITION BY security_id, value_date::DATE)
