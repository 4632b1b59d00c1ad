WITH lists AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY' THEN body END AS document
    FROM {{responses}}
    WHERE kind = 'term_rates'
),
products AS (
    SELECT payload_id, selector, id AS place, type AS shape, value AS product
    FROM lists, json_each(document)
),
chosen AS (
    SELECT payload_id, arg_max(value::VARCHAR, id) FILTER (key = 'variants') AS listed
    FROM products, json_each(product)
    GROUP BY payload_id, selector, place
    HAVING arg_max(value::VARCHAR, id) FILTER (key = 'type') = to_json(selector)::VARCHAR
       AND selector IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY payload_id)
),
entries AS (SELECT payload_id, id AS place, value AS entry FROM chosen, json_each(listed)),
variants AS (
    SELECT *
    FROM entries
    LEFT JOIN (
        SELECT payload_id, place,
               arg_max(value::VARCHAR, id) FILTER (key = 'durationInMonths') AS duration,
               arg_max(value::VARCHAR, id) FILTER (key = 'rate') AS rate
        FROM entries, json_each(entry)
        GROUP BY payload_id, place
    ) USING (payload_id, place)
),
judged AS (
    SELECT payload_id, feed_id,
           CASE WHEN fetch_failed THEN 'fetch_failed'
                WHEN document IS NULL
                  OR payload_id IN (SELECT payload_id FROM products WHERE shape <> 'OBJECT')
                    THEN 'bad_payload'
                WHEN payload_id NOT IN (SELECT payload_id FROM chosen) THEN 'no_match'
                WHEN json_type(listed) IS DISTINCT FROM 'ARRAY'
                  OR payload_id IN (SELECT payload_id FROM variants WHERE duration IS NULL)
                    THEN 'bad_payload' END AS failure
    FROM lists LEFT JOIN chosen USING (payload_id)
),
rates AS (
    SELECT payload_id, feed_id, months, name, try_cast(rate ->> '$' AS DOUBLE) AS price,
           CASE WHEN rate IS NULL OR rate = 'null' THEN 'no_price'
                WHEN NOT coalesce(isfinite(price), false) THEN 'bad_number' END AS error
    FROM judged JOIN terms USING (feed_id) JOIN variants USING (payload_id)
    WHERE failure IS NULL AND try_cast(duration AS DOUBLE) = months
    QUALIFY place = max(place) OVER (PARTITION BY payload_id, months)
)
SELECT payload_id, feed_id, months, name, CASE WHEN error IS NULL THEN price END AS price_lc, error
FROM rates
UNION ALL BY NAME
SELECT payload_id, feed_id, failure AS error FROM judged WHERE failure IS NOT NULL
