WITH used AS (
    SELECT 'security_prices' AS table_name, security_id, currency, value_date::DATE AS dated
    FROM security_prices
    UNION ALL
    SELECT 'security_distributions', security_id, currency, ex_date FROM security_distributions
    UNION ALL
    SELECT 'security_values', security_id, currency, value_date FROM security_values
)
SELECT table_name, security_id, currency, master_currency, count(*) AS row_count,
       min(dated) AS first_day, max(dated) AS last_day
FROM (
    SELECT table_name, security_id, dated, upper(trim(u.currency, ' ')) AS currency,
           upper(trim(m.currency, ' ')) AS master_currency
    FROM used u JOIN security_master m USING (security_id)
)
WHERE currency <> '' AND master_currency <> '' AND currency <> master_currency
GROUP BY ALL
