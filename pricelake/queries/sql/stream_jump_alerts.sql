WITH timely AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM observations WHERE isfinite(price_lc) AND price_lc > 0)
    QUALIFY value_date = max(value_date) OVER (PARTITION BY security_id ORDER BY seq)
)
SELECT seq, security_id, value_date, price_lc,
       lag(price_lc) OVER (PARTITION BY security_id ORDER BY seq) AS previous_price,
       price_lc / previous_price AS ratio
FROM timely
QUALIFY ratio > 1.1::DOUBLE OR ratio < 0.9::DOUBLE
