-- The current parameters with one column each.
SELECT security_id,
       max(parameter_value) FILTER (parameter_id = 20) AS data_source,
       max(parameter_value) FILTER (parameter_id = 21) AS ticker,
       max(parameter_value) FILTER (parameter_id = 59) AS export_flag,
       max(parameter_value) FILTER (parameter_id = 60) AS product,
       max(parameter_value) FILTER (parameter_id = 61) AS subgroup
FROM {{current_parameters}}
GROUP BY security_id
