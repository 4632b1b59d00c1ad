SELECT coalesce(source, 'unknown') AS source, window_start, count(*) AS fetches,
       count(*) FILTER (fetch_error IS NOT NULL OR body IS NULL) AS failures,
       failures / fetches AS failure_share
FROM (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, run_ts) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM (SELECT DISTINCT * FROM payloads)
)
LEFT JOIN feeds USING (feed_id)
GROUP BY 1, 2
