-- The stored prices after upserting `writes`, whose greatest `seq` wins, and thinning `run_days`.
-- The including statement defines both.
SELECT *
FROM (
    SELECT security_id, value_date, price_lc, currency, source
    FROM (SELECT * FROM security_prices UNION ALL BY NAME SELECT * FROM writes)
    QUALIFY row_number() OVER (
        PARTITION BY security_id, value_date ORDER BY seq DESC NULLS LAST
    ) = 1
)
WINDOW one_day AS (PARTITION BY security_id, value_date::DATE)
QUALIFY value_date::DATE NOT IN (SELECT * FROM run_days)
     OR row_number() OVER (one_day ORDER BY price_lc DESC NULLS LAST, value_date DESC) = 1
     OR row_number() OVER (one_day ORDER BY price_lc ASC NULLS FIRST, value_date DESC) = 1
     OR row_number() OVER (one_day ORDER BY value_date DESC) = 1
