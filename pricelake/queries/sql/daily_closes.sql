-- Each security's latest positive price of each date, with the close before it.
SELECT *,
       lag(value_day) OVER history AS previous_day,
       close_price / lag(close_price) OVER history - 1 AS daily_return,
       lag(close_price) OVER history AS previous_close
FROM (
    SELECT security_id, value_date::DATE AS value_day, price_lc AS close_price, currency
    FROM security_prices
    WHERE price_lc > 0
    QUALIFY row_number() OVER (PARTITION BY security_id, value_day ORDER BY value_date DESC) = 1
)
WINDOW history AS (PARTITION BY security_id ORDER BY value_day)
