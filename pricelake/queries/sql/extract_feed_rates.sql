-- [\pZ\t-\r\x85] is Unicode white space.
WITH items AS (
    SELECT payload_id, selector, unnest(found) AS item, generate_subscripts(found, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(body, '(?s)<item>(.*?)</item>', 1) AS found
        FROM {{responses}}
        WHERE kind = 'rate_feed'
    )
),
chosen AS (
    SELECT payload_id,
           regexp_extract(
               arg_min(item, place),
               '<cb:value>[\pZ\t-\r\x85]*([0-9,.-]+)[\pZ\t-\r\x85]*</cb:value>', 1
           ) AS written
    FROM items
    WHERE regexp_matches(
        item,
        '<cb:rateName>[\pZ\t-\r\x85]*' || regexp_escape(selector) || '[\pZ\t-\r\x85]*</cb:rateName>'
    )
    GROUP BY payload_id
),
judged AS (
    SELECT payload_id, feed_id, try_cast(replace(written, ',', '.') AS DOUBLE) AS rate,
           CASE WHEN fetch_failed THEN 'fetch_failed'
                WHEN written IS NULL THEN 'no_match'
                WHEN written = '' THEN 'no_price'
                WHEN NOT coalesce(isfinite(rate), false) THEN 'bad_number' END AS error
    FROM {{responses}} LEFT JOIN chosen USING (payload_id)
    WHERE kind = 'rate_feed'
)
SELECT payload_id, feed_id, CASE WHEN error IS NULL THEN rate END AS price_lc, error FROM judged
