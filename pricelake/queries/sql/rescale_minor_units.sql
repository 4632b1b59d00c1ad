WITH stepped AS (
    SELECT *, lag(price_lc) OVER (PARTITION BY security_id ORDER BY value_date) AS previous
    FROM security_prices
    WHERE currency = 'GBP' AND price_lc > 0
),
levelled AS (
    SELECT *,
           sum(CASE WHEN price_lc / previous BETWEEN 50 AND 200 THEN 1
                    WHEN previous / price_lc BETWEEN 50 AND 200 THEN -1
                    ELSE 0 END) OVER (PARTITION BY security_id ORDER BY value_date) AS level
    FROM stepped
),
usual AS (
    SELECT security_id, level AS usual_level
    FROM levelled
    GROUP BY security_id, level
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY count(*) DESC, level) = 1
)
SELECT security_id, value_date, price_lc, (level - usual_level)::INT AS unit_shift,
       price_lc / pow(100, unit_shift) AS price_fixed
FROM levelled JOIN usual USING (security_id)
