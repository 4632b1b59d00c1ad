WITH closes AS (
    SELECT *, max(close_price) OVER (PARTITION BY security_id ORDER BY value_day) AS peak
    FROM {{daily_closes}}
),
troughs AS (
    SELECT security_id, peak, 1 - close_price / peak AS drawdown,
           CASE WHEN close_price < peak THEN value_day END AS trough_day
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY security_id ORDER BY close_price / peak, value_day) = 1
)
SELECT security_id, drawdown,
       max(value_day) FILTER (value_day < trough_day AND close_price = t.peak) AS peak_day,
       trough_day,
       min(value_day) FILTER (value_day > trough_day AND close_price >= t.peak) AS recovery_day
FROM troughs t JOIN closes USING (security_id)
GROUP BY security_id, drawdown, trough_day
