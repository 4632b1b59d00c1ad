SELECT p.*, rn_high = 1 AS is_high, rn_low = 1 AS is_low, rn_last = 1 AS is_last
FROM security_prices p JOIN {{rank_high_low_last}} USING (security_id, value_date)
WHERE NOT would_remove
