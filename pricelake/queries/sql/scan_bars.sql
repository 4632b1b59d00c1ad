SELECT * FROM bars WHERE run_ts = TIMESTAMP '2025-03-14 16:00:07'
