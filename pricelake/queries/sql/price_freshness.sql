SELECT m.security_id, max(value_date) AS last_value_date,
       (DATE '2025-03-14' - last_value_date::DATE)::INT AS age_days,
       CASE WHEN age_days IS NULL THEN 'never'
            WHEN age_days < 0 THEN 'future'
            WHEN age_days > 4 THEN 'stale'
            ELSE 'fresh' END AS status
FROM security_master m
LEFT JOIN security_prices p ON p.security_id = m.security_id AND price_lc IS NOT NULL
WHERE is_active
GROUP BY m.security_id
