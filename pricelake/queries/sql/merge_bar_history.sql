SELECT symbol, resolution, bar_ts, first(b.close ORDER BY run_ts DESC, bar_id DESC) AS close,
       min(run_ts) AS first_run, max(run_ts) AS last_run, count(DISTINCT b.close) > 1 AS revised
FROM bars b
WHERE isfinite(b.close)
GROUP BY symbol, resolution, bar_ts
