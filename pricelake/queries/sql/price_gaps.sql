SELECT security_id, priced_before, priced_after, count(*)::INT AS missing_weekdays
FROM (
    SELECT *, unnest(range(priced_before + 1, priced_after, INTERVAL 1 DAY)) AS missed
    FROM (
        SELECT security_id, value_day AS priced_after,
               lag(value_day) OVER (PARTITION BY security_id ORDER BY value_day) AS priced_before
        FROM {{daily_rates}}
    )
)
WHERE isodow(missed) <= 5
GROUP BY ALL
