SELECT security_id, run_ts AS silent_since,
       lead(run_ts) OVER (PARTITION BY security_id ORDER BY run_ts) AS resumed_at
FROM (SELECT DISTINCT security_id, run_ts FROM observations WHERE isfinite(price_lc))
QUALIFY coalesce(resumed_at, (SELECT max(run_ts) FROM observations)) > run_ts + INTERVAL 3 HOUR
