WITH writes AS (SELECT * FROM {{document_writes}} WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07'),
run_days AS (SELECT DATE '2025-03-14')
SELECT * FROM {{written_and_thinned}}
