WITH writes AS (SELECT * FROM observations WHERE price_lc IS NULL OR isfinite(price_lc)),
run_days AS (SELECT NULL::DATE WHERE false)
SELECT * FROM {{written_and_thinned}}
