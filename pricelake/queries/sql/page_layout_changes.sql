WITH layouts AS (
    SELECT payload_id, feed_id, run_ts,
           list_sort(list_distinct(
               [lower(tag) FOR tag IN regexp_extract_all(body, '<([A-Za-z][A-Za-z0-9]*)', 1)]
           )) AS tags
    FROM {{responses}}
    WHERE kind IN ('fund_page', 'coin_page') AND NOT fetch_failed
)
SELECT payload_id, feed_id, run_ts, previous_payload_id,
       array_to_string([tag FOR tag IN tags IF tag NOT IN earlier], ',') AS added_tags,
       array_to_string([tag FOR tag IN earlier IF tag NOT IN tags], ',') AS removed_tags
FROM (
    SELECT *, lag(payload_id) OVER history AS previous_payload_id, lag(tags) OVER history AS earlier
    FROM layouts
    WINDOW history AS (PARTITION BY feed_id ORDER BY run_ts, payload_id)
)
WHERE tags <> earlier
