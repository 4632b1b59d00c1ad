SELECT security_id, value_date, price_lc, currency, source
FROM {{ticker_writes}}
QUALIFY seq = max(seq) OVER (PARTITION BY security_id, value_date)
