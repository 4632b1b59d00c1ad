SELECT security_id, value_date, price_lc, currency
FROM {{upsert_prices}}
QUALIFY value_date = max(value_date) OVER (PARTITION BY security_id)
