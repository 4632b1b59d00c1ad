SELECT security_id, name, data_source, ticker, export_flag, product, subgroup, value_date, price_lc
FROM security_master
LEFT JOIN {{current_values}} USING (security_id)
LEFT JOIN {{export_latest_prices}} USING (security_id)
