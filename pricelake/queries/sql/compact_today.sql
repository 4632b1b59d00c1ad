SELECT p.*
FROM security_prices p JOIN {{rank_high_low_last}} USING (security_id, value_date)
WHERE value_date::DATE <> DATE '2025-03-14' OR NOT would_remove
