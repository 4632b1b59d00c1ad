SELECT security_id, max(value_date) AS last_value_date FROM security_prices GROUP BY security_id
