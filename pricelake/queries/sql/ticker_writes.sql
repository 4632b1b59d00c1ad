-- The prices that the ticker runs write, numbered in order of writing.
SELECT run_ts, security_id, date_trunc('minute', run_ts) AS value_date, price_lc, currency,
       'bar_feed' AS source, row_number() OVER (ORDER BY run_ts) AS seq
FROM {{quote_tickers}}
WHERE error IS NULL
