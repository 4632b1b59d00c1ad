WITH writes AS (SELECT * FROM observations WHERE price_lc IS NULL OR isfinite(price_lc)),
run_days AS (SELECT DISTINCT value_date::DATE FROM writes)
SELECT * FROM {{written_and_thinned}}
