WITH quotes AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body END AS document
    FROM {{responses}}
    WHERE kind = 'quote'
),
fields AS (
    SELECT payload_id,
           arg_max(value::VARCHAR, id) FILTER (key = 'last') AS latest,
           arg_max(value::VARCHAR, id) FILTER (key = 'previousLast') AS previous
    FROM quotes, json_each(document)
    GROUP BY payload_id
),
judged AS (
    SELECT payload_id, feed_id,
           latest IS NULL OR latest IN ('null', 'false', '""', '[]', '{}')
               OR coalesce(try_cast(latest AS DOUBLE) = 0, false) AS falls_back,
           CASE WHEN falls_back THEN previous ELSE latest END AS chosen,
           try_cast(chosen ->> '$' AS DOUBLE) AS price,
           CASE WHEN fetch_failed THEN 'fetch_failed'
                WHEN document IS NULL THEN 'bad_payload'
                WHEN chosen IS NULL OR chosen = 'null' THEN 'no_price'
                WHEN NOT coalesce(isfinite(price), false) THEN 'bad_number' END AS error
    FROM quotes LEFT JOIN fields USING (payload_id)
)
SELECT payload_id, feed_id,
       CASE WHEN error IS NULL THEN price END AS price_lc,
       CASE WHEN error IS NULL THEN falls_back END AS used_previous,
       error
FROM judged
