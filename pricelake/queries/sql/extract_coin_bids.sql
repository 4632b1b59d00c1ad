-- [\pZ\t-\r\x85] is Unicode white space.
WITH found AS (
    SELECT payload_id, feed_id, fetch_failed,
           CASE WHEN contains(selector, ' ')
                THEN regexp_escape(regexp_extract(selector, '(?s)^(.*) ', 1)) || '[\pZ\t-\r\x85]*'
                     || regexp_escape(regexp_extract(selector, '[^ ]*$'))
                ELSE regexp_escape(selector) END AS label,
           regexp_extract(
               page_text,
               '(?s)' || label
                   || '.*?([0-9'']+[.,][0-9]+)[\pZ\t-\r\x85]*\n[\pZ\t-\r\x85]*[0-9'']+[.,][0-9]', 1
           ) AS amount,
           regexp_extract_all(
               page_text,
               'Verwendeter Kurs von:[\pZ\t-\r\x85]*'
                   || '(\d\d\.\d\d\.\d{4}[\pZ\t-\r\x85]+\d\d:\d\d:\d\d)', 1
           )[-1] AS stamp
    FROM {{responses}} JOIN {{html_to_text}} USING (payload_id)
    WHERE kind = 'coin_page'
),
judged AS (
    SELECT payload_id, feed_id,
           try_cast(amount.replace('''', '').replace(',', '.') AS DOUBLE) AS price,
           try_strptime(left(stamp, 10) || ' ' || right(stamp, 8), '%d.%m.%Y %H:%M:%S') AS moment,
           CASE WHEN fetch_failed THEN 'fetch_failed'
                WHEN price IS NULL THEN 'no_price'
                WHEN stamp IS NULL THEN 'no_date'
                WHEN moment IS NULL OR year(moment) < 1 THEN 'bad_date'
                WHEN price <= 0 THEN 'non_positive' END AS error
    FROM found
)
SELECT payload_id, feed_id,
       CASE WHEN error IS NULL THEN price END AS price_lc,
       CASE WHEN error IS NULL THEN moment END AS source_ts,
       error
FROM judged
