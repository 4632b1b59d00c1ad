WITH rates AS (
    SELECT main_id, value_date AS quoted_at, price_lc AS rate
    FROM (SELECT main_id, max(security_id) AS security_id FROM security_master GROUP BY main_id)
    JOIN security_prices USING (security_id)
    WHERE price_lc > 0
),
matched AS (
    SELECT *, currency <> 'CHF' AND quoted_at >= value_date - INTERVAL 168 HOUR AS usable
    FROM (SELECT *, currency || '/CHF' AS pair FROM security_prices WHERE currency IS NOT NULL)
    ASOF LEFT JOIN rates ON pair = main_id AND value_date >= quoted_at
)
SELECT security_id, value_date, currency, CASE WHEN usable THEN quoted_at END AS fx_time,
       CASE WHEN currency = 'CHF' THEN 1 WHEN usable THEN rate END AS fx_rate,
       price_lc * fx_rate AS price_chf
FROM matched
