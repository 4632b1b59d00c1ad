WITH writes AS {{ticker_writes}},
run_days AS (SELECT DISTINCT run_ts::DATE FROM bars)
SELECT * FROM {{written_and_thinned}}
