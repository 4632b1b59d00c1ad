SELECT * FROM security_prices WHERE value_date::DATE = DATE '2025-03-14'
