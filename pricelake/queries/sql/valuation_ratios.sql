WITH metrics AS (
    SELECT security_id, currency, parameter_id, value_date AS value_day, max(metric_value) AS metric
    FROM security_values
    WHERE value_date IS NOT NULL AND metric_value IS NOT NULL
    GROUP BY ALL
)
SELECT c.security_id, c.value_day, close_price, e.metric AS earnings, b.metric AS book_value,
       CASE WHEN earnings > 0 THEN close_price / earnings::DOUBLE END AS price_earnings,
       CASE WHEN book_value > 0 THEN close_price / book_value::DOUBLE END AS price_book
FROM {{daily_closes}} c
ASOF LEFT JOIN (SELECT * FROM metrics WHERE parameter_id = 30) e
    ON e.security_id = c.security_id AND e.currency = c.currency AND e.value_day <= c.value_day
ASOF LEFT JOIN (SELECT * FROM metrics WHERE parameter_id = 31) b
    ON b.security_id = c.security_id AND b.currency = c.currency AND b.value_day <= c.value_day
WHERE e.metric IS NOT NULL OR b.metric IS NOT NULL
