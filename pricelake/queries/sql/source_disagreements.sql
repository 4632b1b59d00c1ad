WITH kept AS (
    SELECT security_id, source, value_date, arg_max(price_lc, seq) AS price_lc
    FROM observations
    WHERE isfinite(price_lc)
    GROUP BY ALL
),
asks AS (
    SELECT *
    FROM kept JOIN (SELECT DISTINCT security_id, source AS other_source FROM kept) USING (security_id)
    WHERE source <> other_source
)
SELECT a.security_id, a.value_date, a.source, a.other_source, a.price_lc,
       o.value_date AS other_time, o.price_lc AS other_price
FROM asks a
ASOF JOIN kept o
    ON o.security_id = a.security_id AND o.source = a.other_source AND o.value_date <= a.value_date
WHERE o.value_date >= a.value_date - INTERVAL 5 MINUTE
  AND abs(a.price_lc - o.price_lc) > 0.01::DOUBLE * abs(o.price_lc)
