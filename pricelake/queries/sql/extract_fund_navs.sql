-- [\pZ\t-\r\x85] is Unicode white space.
WITH found AS (
    SELECT payload_id, feed_id, fetch_failed,
           regexp_extract(
               page_text,
               '(?:^|[^\pL\pN_])' || regexp_escape(selector)
                   || '[\pZ\t-\r\x85]*\n[\pZ\t-\r\x85]*([0-9'']+[.,][0-9]+)', 1
           ) AS amount,
           coalesce(
               nullif(regexp_extract(page_text, 'NAV Datum[\pZ\t-\r\x85]*(\d\d\.\d\d\.\d{4})', 1), ''),
               regexp_extract(
                   page_text,
                   '[\d.,]%[\pZ\t-\r\x85]*\([+-]?[\d.,]+\)[\pZ\t-\r\x85]*(\d\d\.\d\d\.\d{4})', 1
               )
           ) AS stamp
    FROM {{responses}} JOIN {{html_to_text}} USING (payload_id)
    WHERE kind = 'fund_page'
),
judged AS (
    SELECT payload_id, feed_id,
           try_cast(amount.replace('''', '').replace(',', '.') AS DOUBLE) AS price,
           try_strptime(stamp, '%d.%m.%Y') + INTERVAL 18 HOUR AS moment,
           CASE WHEN fetch_failed THEN 'fetch_failed'
                WHEN price IS NULL THEN 'no_price'
                WHEN stamp = '' THEN 'no_date'
                WHEN moment IS NULL OR year(moment) < 1 THEN 'bad_date'
                WHEN price <= 0 THEN 'non_positive' END AS error
    FROM found
)
SELECT payload_id, feed_id,
       CASE WHEN error IS NULL THEN price END AS price_lc,
       CASE WHEN error IS NULL THEN moment END AS source_ts,
       error
FROM judged
