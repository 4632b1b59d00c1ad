-- Each distinct payload of a known feed, with that feed's configuration.
SELECT *, fetch_error IS NOT NULL OR body IS NULL AS fetch_failed
FROM (SELECT DISTINCT * FROM payloads)
JOIN feeds USING (feed_id)
