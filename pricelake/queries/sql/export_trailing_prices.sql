SELECT security_id,
       replace(strftime(p.value_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS value_date,
       price_lc, currency, source,
       row_number() OVER (ORDER BY security_id, p.value_date) AS export_position
FROM security_prices p
WHERE p.value_date >= TIMESTAMP '2024-02-08 16:00:07'
