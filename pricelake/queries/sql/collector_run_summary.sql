WITH ticker_units AS (
    SELECT q.run_ts, q.security_id, q.error
    FROM {{quote_tickers}} q
    JOIN security_parameter_log l
      ON l.security_id = q.security_id AND l.parameter_id = 20 AND l.parameter_value = 'bar_feed'
     AND coalesce(l.valid_to >= q.run_ts::DATE, true)
),
document_units AS (
    SELECT r.run_ts, r.payload_id, count(c.error) AS errors,
           count(c.payload_id) - count(c.error) AS accepted
    FROM {{responses}} r
    LEFT JOIN {{document_candidates}} c ON c.payload_id = r.payload_id
    WHERE kind IN ('rate_feed', 'term_rates', 'quote', 'fund_page', 'coin_page')
    GROUP BY ALL
)
SELECT 'tickers' AS collector, run_ts, count(security_id) AS units, count(error) AS failed_units,
       count(security_id) - count(error) AS accepted_prices
FROM (SELECT DISTINCT run_ts FROM bars) LEFT JOIN ticker_units USING (run_ts)
GROUP BY run_ts
UNION ALL
SELECT 'documents', run_ts, count(payload_id), count(*) FILTER (errors > 0),
       coalesce(sum(accepted), 0)::BIGINT
FROM (SELECT DISTINCT run_ts FROM payloads) LEFT JOIN document_units USING (run_ts)
GROUP BY run_ts
