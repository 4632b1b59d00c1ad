WITH latest AS (
    SELECT security_id, price_lc, currency
    FROM security_prices
    WHERE price_lc > 0 AND value_date::DATE <= DATE '2025-03-14'
      AND security_id IN (SELECT security_id FROM security_master WHERE is_active)
    QUALIFY value_date = max(value_date) OVER (PARTITION BY security_id)
),
payouts AS (
    SELECT security_id, ex_date, currency AS paid_in,
           CASE WHEN ex_date BETWEEN '2024-03-15' AND '2025-03-14' THEN amount END AS recent
    FROM {{distinct_payouts}}
)
SELECT security_id, price_lc, currency,
       count(recent) FILTER (paid_in = currency) AS payout_count,
       coalesce(sum(recent) FILTER (paid_in = currency), 0)::DECIMAL(28, 6) AS payout_sum,
       count(recent) - payout_count AS other_currency_count,
       payout_sum::DOUBLE / price_lc AS payout_yield,
       min(ex_date) FILTER (ex_date > '2025-03-14') AS next_ex_date
FROM latest LEFT JOIN payouts USING (security_id)
GROUP BY security_id, price_lc, currency
