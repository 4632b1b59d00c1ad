SELECT DISTINCT seq, security_id, value_date, source,
       CASE WHEN price_lc IS NULL THEN 'no_price'
            WHEN NOT isfinite(price_lc) THEN 'bad_number'
            WHEN price_lc <= 0
             AND source IN (SELECT source FROM feeds WHERE kind IN ('fund_page', 'coin_page'))
                THEN 'non_positive'
            WHEN security_id NOT IN (SELECT security_id FROM security_master)
                THEN 'unknown_security' END AS error
FROM observations
