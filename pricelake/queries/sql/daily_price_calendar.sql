WITH priced AS (SELECT * FROM security_prices WHERE price_lc IS NOT NULL),
calendar AS (
    SELECT security_id,
           unnest(generate_series(DATE '2024-02-08', DATE '2025-03-14', INTERVAL 1 DAY))::DATE
               AS value_day
    FROM (SELECT DISTINCT security_id FROM priced)
)
SELECT c.security_id, value_day, price_lc, currency, value_date AS priced_at,
       (value_day - value_date::DATE)::INT AS age_days
FROM calendar c
ASOF JOIN priced p ON p.security_id = c.security_id AND value_date < (value_day + 1)::TIMESTAMP
