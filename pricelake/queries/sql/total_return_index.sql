WITH paid AS (
    SELECT c.security_id, value_day, close_price, previous_close,
           coalesce(sum(amount), 0)::DECIMAL(28, 6) AS payout
    FROM {{daily_closes}} c
    LEFT JOIN (SELECT * FROM {{distinct_payouts}} WHERE amount > 0) p
      ON p.security_id = c.security_id AND p.currency = c.currency
     AND ex_date > previous_day AND ex_date <= value_day
    GROUP BY ALL
)
SELECT security_id, value_day, close_price, payout,
       product(coalesce((close_price + payout::DOUBLE) / previous_close, 100))
           OVER (PARTITION BY security_id ORDER BY value_day) AS return_index
FROM paid
