SELECT symbol, time_bucket(INTERVAL 15 MINUTE, bar_ts) AS window_start,
       arg_min(close, bar_ts) AS open_price, max(close) AS high_price, min(close) AS low_price,
       arg_max(close, bar_ts) AS close_price, count(*) AS bar_count
FROM {{merge_bar_history}}
WHERE resolution = '1m'
GROUP BY ALL
