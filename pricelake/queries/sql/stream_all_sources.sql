WITH writes AS (
    SELECT *, 'stored' AS origin, 0 AS turn FROM security_prices
    UNION ALL BY NAME SELECT *, 'tickers' AS origin, 1 AS turn FROM {{ticker_writes}}
    UNION ALL BY NAME SELECT *, 'documents' AS origin, 2 AS turn FROM {{document_writes}}
    UNION ALL BY NAME SELECT *, 'backlog' AS origin, 3 AS turn FROM observations
    WHERE price_lc IS NULL OR isfinite(price_lc)
),
winners AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY security_id, value_date ORDER BY run_ts DESC NULLS LAST, turn DESC, seq DESC
    ) = 1
),
run_days AS (
    SELECT run_ts::DATE FROM bars
    UNION SELECT run_ts::DATE FROM payloads
    UNION SELECT run_ts::DATE FROM observations
),
ranked AS (
    SELECT *,
           least(
               row_number() OVER (same_day ORDER BY price_lc DESC NULLS LAST, value_date DESC),
               row_number() OVER (same_day ORDER BY price_lc NULLS FIRST, value_date DESC),
               row_number() OVER (same_day ORDER BY value_date DESC)
           ) AS best_rank
    FROM winners
    WINDOW same_day AS (PARTITION BY security_id, value_date::DATE)
)
SELECT security_id, value_date, price_lc, currency, source, origin, run_ts
FROM ranked
WHERE best_rank = 1 OR value_date::DATE NOT IN (FROM run_days)
