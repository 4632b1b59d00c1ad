SELECT run_ts, symbol, resolution, bar_ts, CASE WHEN isfinite(close) THEN close END AS close
FROM bars
WHERE resolution IN ('1m', '1d')
QUALIFY row_number() OVER (
    PARTITION BY run_ts, symbol ORDER BY resolution = '1m' DESC, bar_ts DESC, bar_id DESC
) = 1
