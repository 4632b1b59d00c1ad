SELECT feed_id, months, name, max(m.security_id) AS security_id, count(m.security_id) AS matches,
       CASE WHEN matches = 0 THEN 'unknown_name' END AS error
FROM (
    SELECT feed_id, months, name FROM terms
    UNION ALL
    SELECT feed_id, NULL, name FROM feeds WHERE kind <> 'term_rates'
)
LEFT JOIN security_master m USING (name)
GROUP BY feed_id, months, name
