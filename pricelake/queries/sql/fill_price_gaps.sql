WITH closing AS (
    SELECT * FROM bars
    WHERE resolution IN ('1m', '1d') AND isfinite(close)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, bar_ts::DATE
        ORDER BY resolution = '1m' DESC, bar_ts DESC, run_ts DESC, bar_id DESC
    ) = 1
)
SELECT security_id, bar_ts AS value_date, close AS price_lc,
       nullif(upper(left(currency, 3)), '') AS currency, 'bar_feed' AS source, resolution
FROM (SELECT DISTINCT security_id, ticker FROM {{resolve_tickers}}) wanted
JOIN {{decoded_tickers}} USING (ticker)
JOIN closing USING (symbol)
LEFT JOIN (SELECT DISTINCT * FROM symbols) USING (symbol)
WHERE NOT EXISTS (
    FROM security_prices p
    WHERE p.security_id = wanted.security_id AND p.value_date::DATE = bar_ts::DATE
      AND p.price_lc IS NOT NULL
)
