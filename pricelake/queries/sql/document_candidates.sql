WITH extracted AS (
    SELECT * FROM {{extract_feed_rates}}
    UNION ALL BY NAME SELECT * FROM {{extract_term_rates}}
    UNION ALL BY NAME SELECT * FROM {{extract_quotes}}
    UNION ALL BY NAME SELECT * FROM {{extract_fund_navs}}
    UNION ALL BY NAME SELECT * FROM {{extract_coin_bids}}
),
identified AS (
    SELECT e.*, r.run_ts, r.currency, r.source, m.security_id,
           coalesce(e.error, CASE WHEN m.security_id IS NULL THEN 'unknown_name' END) AS reason
    FROM extracted e
    JOIN {{responses}} r USING (payload_id)
    LEFT JOIN (SELECT name, max(security_id) AS security_id FROM security_master GROUP BY name) m
        ON m.name = CASE WHEN r.kind = 'term_rates' THEN e.name ELSE r.name END
)
SELECT payload_id, months, run_ts, security_id,
       CASE WHEN reason IS NULL THEN coalesce(source_ts, date_trunc('minute', run_ts)) END
           AS value_date,
       CASE WHEN reason IS NULL THEN price_lc END AS price_lc,
       currency, source, reason AS error
FROM identified
