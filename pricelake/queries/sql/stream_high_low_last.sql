SELECT security_id, value_date::DATE AS value_day,
       max(price_lc) AS high_price,
       first(value_date ORDER BY price_lc DESC, value_date DESC) AS high_time,
       min(price_lc) AS low_price,
       first(value_date ORDER BY price_lc ASC, value_date DESC) AS low_time,
       first(price_lc ORDER BY value_date DESC, seq DESC) AS last_price,
       max(value_date) AS last_time
FROM observations
WHERE isfinite(price_lc)
GROUP BY ALL
