SELECT collector,
       rank() OVER (
           ORDER BY run_ts, collector = 'documents', payload_id, months NULLS FIRST, security_id
       ) AS seq,
       security_id, value_date, price_lc, currency, source, run_ts
FROM (
    SELECT 'tickers' AS collector, * EXCLUDE (seq) FROM {{ticker_writes}}
    UNION ALL BY NAME
    SELECT 'documents' AS collector, * FROM {{document_candidates}} WHERE error IS NULL
)
