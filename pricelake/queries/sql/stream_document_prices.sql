SELECT security_id, value_date, price_lc, currency, source, payload_id
FROM {{document_writes}}
QUALIFY seq = max(seq) OVER (PARTITION BY security_id, value_date)
