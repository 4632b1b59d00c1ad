WITH yields AS (
    SELECT value_day AS yield_day, rate AS gov_yield
    FROM {{daily_rates}}
    WHERE security_id = (SELECT max(security_id) FROM security_master WHERE main_id = 'GOV-10Y')
)
SELECT feed_id, months, value_day, rate, gov_yield, rate - gov_yield AS spread,
       rank() OVER (PARTITION BY months, value_day ORDER BY rate)::INT AS lender_rank
FROM {{daily_term_rates}} ASOF LEFT JOIN yields ON value_day >= yield_day
