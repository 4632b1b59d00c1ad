SELECT security_id, value_date, price_lc, median(price_lc) OVER around AS neighbour_median,
       price_lc / neighbour_median AS ratio
FROM security_prices
WHERE price_lc > 0
WINDOW around AS (
    PARTITION BY security_id ORDER BY value_date
    ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(price_lc) OVER around >= 4
    AND (price_lc > 2 * neighbour_median OR price_lc < neighbour_median / 2)
