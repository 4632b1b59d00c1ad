WITH moved AS (
    SELECT coalesce(group_id, security_id) AS new_id, p.*
    FROM security_prices p LEFT JOIN {{duplicate_security_groups}} USING (security_id)
)
SELECT new_id AS security_id, value_date, price_lc, currency, source,
       moved.security_id AS original_id,
       count(*) OVER (PARTITION BY new_id, value_date) AS merged_rows
FROM moved
QUALIFY row_number() OVER (
    PARTITION BY new_id, value_date ORDER BY price_lc IS NULL, moved.security_id DESC
) = 1
