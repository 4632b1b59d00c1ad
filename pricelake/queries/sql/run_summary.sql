WITH with_tickers AS (
    SELECT security_id, value_date FROM security_prices
    UNION
    SELECT security_id, value_date FROM {{ticker_writes}}
    WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07'
),
after_tickers AS {{collect_ticker_prices}},
with_documents AS (
    SELECT *
    FROM (
        SELECT * FROM after_tickers
        UNION ALL BY NAME
        SELECT * FROM {{document_writes}} WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07'
    )
    QUALIFY row_number() OVER (
        PARTITION BY security_id, value_date ORDER BY seq DESC NULLS LAST
    ) = 1
),
removed_by_documents AS (
    SELECT security_id
    FROM with_documents
    WHERE value_date::DATE = DATE '2025-03-14'
    WINDOW one AS (PARTITION BY security_id)
    QUALIFY row_number() OVER (one ORDER BY price_lc DESC NULLS LAST, value_date DESC) > 1
        AND row_number() OVER (one ORDER BY price_lc ASC NULLS FIRST, value_date DESC) > 1
        AND row_number() OVER (one ORDER BY value_date DESC) > 1
)
SELECT collector, coalesce(units, 0) AS units, coalesce(failed_units, 0) AS failed_units,
       coalesce(accepted_prices, 0) AS accepted_prices,
       CASE collector
           WHEN 'tickers'
               THEN (SELECT count(*) FROM with_tickers) - (SELECT count(*) FROM after_tickers)
           ELSE (SELECT count(*) FROM removed_by_documents)
       END AS rows_removed
FROM (VALUES ('tickers'), ('documents')) collectors (collector)
LEFT JOIN (SELECT * FROM {{collector_run_summary}} WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07')
    USING (collector)
