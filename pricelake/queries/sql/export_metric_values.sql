SELECT security_id, value_date::VARCHAR AS value_date, parameter_id,
       metric_value::VARCHAR AS metric_value, currency,
       row_number() OVER (
           ORDER BY v.value_date DESC NULLS LAST, security_id, parameter_id,
                    v.metric_value NULLS FIRST, currency NULLS FIRST
       ) AS export_position
FROM security_values v
