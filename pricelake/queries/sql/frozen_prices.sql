SELECT security_id, min(value_date) AS first_time, max(value_date) AS last_time, price_lc,
       count(*) AS row_count, count(DISTINCT value_date::DATE) AS day_count
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY security_id ORDER BY value_date)
           - row_number() OVER (PARTITION BY security_id, price_lc ORDER BY value_date) AS stretch
    FROM security_prices
    WHERE price_lc IS NOT NULL
)
GROUP BY security_id, price_lc, stretch
HAVING day_count >= 5
