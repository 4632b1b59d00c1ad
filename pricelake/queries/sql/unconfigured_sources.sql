SELECT security_id, source, count(*) FILTER (uncovered) AS uncovered_rows, count(*) AS all_rows,
       min(value_date) FILTER (uncovered) AS first_time,
       max(value_date) FILTER (uncovered) AS last_time
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM security_parameter_log l
        WHERE l.security_id = p.security_id AND parameter_id = 20 AND parameter_value = source
          AND coalesce(valid_from <= value_date::DATE, true)
          AND coalesce(valid_to >= value_date::DATE, true)
    ) AS uncovered
    FROM security_prices p
)
GROUP BY security_id, source
HAVING uncovered_rows > 0
