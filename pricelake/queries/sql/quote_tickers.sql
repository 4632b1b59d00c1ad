WITH live AS (
    SELECT run_ts, l.*
    FROM (SELECT DISTINCT run_ts FROM bars)
    JOIN security_parameter_log l ON coalesce(valid_to, DATE '9999-12-31') >= run_ts::DATE
    WHERE security_id IN (SELECT security_id FROM security_master)
),
wanted AS (
    SELECT run_ts, security_id, parameter_value AS ticker
    FROM live
    SEMI JOIN (SELECT * FROM live WHERE parameter_id = 20 AND parameter_value = 'bar_feed')
        USING (run_ts, security_id)
    WHERE parameter_id = 21
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, security_id
        ORDER BY valid_from DESC NULLS LAST, parameter_value DESC NULLS LAST
    ) = 1
),
pricing AS (
    SELECT * FROM bars
    WHERE resolution IN ('1m', '1d')
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, symbol ORDER BY resolution = '1m' DESC, bar_ts DESC, bar_id DESC
    ) = 1
),
quoted AS (
    SELECT *,
           CASE WHEN bar_id IS NULL THEN 'no_data'
                WHEN close IS NULL THEN 'no_price'
                WHEN NOT isfinite(close) THEN 'bad_number' END AS error
    FROM wanted
    LEFT JOIN {{decoded_tickers}} USING (ticker)
    LEFT JOIN pricing USING (run_ts, symbol)
    LEFT JOIN (SELECT DISTINCT * FROM symbols) USING (symbol)
)
SELECT run_ts, security_id, symbol,
       CASE WHEN error IS NULL THEN close END AS price_lc,
       CASE WHEN error IS NULL THEN nullif(upper(left(currency, 3)), '') END AS currency,
       error
FROM quoted
