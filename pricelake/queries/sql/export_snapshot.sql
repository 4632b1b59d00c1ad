WITH published AS (
    SELECT 'securities' AS dataset, security_id,
           [main_id IS NULL, name IS NULL, currency IS NULL, comment IS NULL] AS nulls
    FROM security_master WHERE is_active
    UNION ALL
    SELECT 'prices', security_id, [price_lc IS NULL, currency IS NULL, source IS NULL]
    FROM security_prices WHERE value_date >= TIMESTAMP '2024-02-08 16:00:07'
    UNION ALL
    SELECT 'latest_prices', security_id, [price_lc IS NULL, currency IS NULL]
    FROM {{export_latest_prices}}
    UNION ALL
    SELECT 'distributions', security_id,
           [ex_date IS NULL, pay_date IS NULL, amount IS NULL, currency IS NULL,
            distribution_type IS NULL]
    FROM security_distributions
    UNION ALL
    SELECT 'values', security_id, [value_date IS NULL, metric_value IS NULL, currency IS NULL]
    FROM security_values
    UNION ALL
    SELECT 'parameter_log', security_id, [parameter_value IS NULL] FROM security_parameter_log
)
SELECT dataset, count(security_id) AS row_count, count(DISTINCT security_id) AS security_count,
       coalesce(sum(list_sum(nulls::INT[])), 0)::BIGINT AS null_fields
FROM (
    VALUES ('securities'), ('prices'), ('latest_prices'), ('distributions'), ('values'),
           ('parameter_log')
) datasets (dataset)
LEFT JOIN published USING (dataset)
GROUP BY dataset
