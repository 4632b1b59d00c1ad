-- Thinning never changes a latest price, so only the order of writing matters.
SELECT security_id, value_date, price_lc, currency
FROM (
    SELECT *, 0 AS turn FROM security_prices
    UNION ALL BY NAME
    SELECT *, 1 AS turn FROM {{ticker_writes}} WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07'
    UNION ALL BY NAME
    SELECT *, 2 AS turn FROM {{document_writes}} WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07'
)
QUALIFY row_number() OVER (
    PARTITION BY security_id ORDER BY value_date DESC, turn DESC, seq DESC
) = 1
