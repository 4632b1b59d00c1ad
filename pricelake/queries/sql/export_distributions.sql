SELECT distribution_id, security_id, ex_date::VARCHAR AS ex_date, pay_date::VARCHAR AS pay_date,
       amount::VARCHAR AS amount, currency, distribution_type,
       row_number() OVER (ORDER BY d.ex_date DESC NULLS LAST, distribution_id) AS export_position
FROM security_distributions d
