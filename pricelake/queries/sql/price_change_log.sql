WITH writes AS (
    SELECT *, row_number() OVER history AS write_number,
           lag({price_lc: price_lc, currency: currency, source: source}) OVER history AS earlier
    FROM (SELECT DISTINCT * FROM observations WHERE price_lc IS NULL OR isfinite(price_lc))
    WINDOW history AS (PARTITION BY security_id, value_date ORDER BY seq)
),
compared AS (
    SELECT *, coalesce(earlier, kept) AS replaced
    FROM writes
    LEFT JOIN (
        SELECT security_id, value_date,
               {price_lc: price_lc, currency: currency, source: source} AS kept
        FROM security_prices
    ) USING (security_id, value_date)
)
SELECT seq, security_id, value_date,
       CASE WHEN replaced IS NULL THEN 'insert'
            WHEN replaced IS DISTINCT FROM {price_lc: price_lc, currency: currency, source: source}
                THEN 'update'
            ELSE 'unchanged' END AS change_kind,
       price_lc, replaced.price_lc AS old_price, replaced.source AS old_source,
       write_number::INT AS write_number
FROM compared
