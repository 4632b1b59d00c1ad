WITH checked AS (
    SELECT 'security_prices' AS table_name, security_id, json_array(value_date) AS rest_of_key,
           price_lc IS NULL AS is_missing
    FROM security_prices
    UNION ALL
    SELECT 'security_parameter_log', security_id, json_array(parameter_id, valid_from),
           parameter_value IS NULL
    FROM security_parameter_log
    UNION ALL
    SELECT 'security_distributions', security_id, json_array(ex_date, distribution_type),
           amount IS NULL
    FROM security_distributions
    UNION ALL
    SELECT 'security_values', security_id, json_array(value_date, parameter_id),
           metric_value IS NULL
    FROM security_values
)
SELECT table_name, count(c.security_id) AS row_count,
       count(c.security_id) FILTER (m.security_id IS NULL) AS orphan_rows,
       count(DISTINCT c.security_id) FILTER (m.security_id IS NULL) AS orphan_securities,
       row_count - count(DISTINCT c.security_id || rest_of_key) AS surplus_rows,
       count(*) FILTER (is_missing) AS null_values
FROM (
    VALUES ('security_prices'), ('security_parameter_log'), ('security_distributions'),
           ('security_values')
) names (table_name)
LEFT JOIN checked c USING (table_name)
LEFT JOIN security_master m ON m.security_id = c.security_id
GROUP BY table_name
