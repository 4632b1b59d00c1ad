SELECT collector, run_ts, security_id, symbol, payload_id, months, error
FROM (
    SELECT 'tickers' AS collector, * FROM {{quote_tickers}}
    UNION ALL BY NAME
    SELECT 'documents' AS collector, * FROM {{document_candidates}}
)
WHERE error IS NOT NULL
