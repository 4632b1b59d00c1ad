WITH writes AS {{document_writes}},
run_days AS (SELECT DISTINCT run_ts::DATE FROM payloads)
SELECT * FROM {{written_and_thinned}}
