SELECT security_id, value_date,
       CASE WHEN o.present IS NULL THEN 'added'
            WHEN n.present IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       n.price_lc, n.currency, n.source, o.price_lc AS old_price
FROM (
    SELECT *, true AS present FROM security_prices
    WHERE value_date >= TIMESTAMP '2024-02-07 16:00:07'
) o
FULL JOIN (
    SELECT *, true AS present FROM {{upsert_prices}}
    WHERE value_date >= TIMESTAMP '2024-02-08 16:00:07'
) n USING (security_id, value_date)
WHERE (o.present, o.price_lc, o.currency, o.source)
    IS DISTINCT FROM (n.present, n.price_lc, n.currency, n.source)
