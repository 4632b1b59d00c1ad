WITH moves AS (
    SELECT value_day, daily_return, coalesce(product, 'unknown') AS named_product,
           coalesce(subgroup, 'unknown') AS named_subgroup
    FROM {{daily_closes}} JOIN {{current_values}} USING (security_id)
    WHERE export_flag = '1' AND daily_return IS NOT NULL
)
SELECT value_day,
       CASE grouping(named_product, named_subgroup)
           WHEN 0 THEN 'subgroup' WHEN 1 THEN 'product' ELSE 'all' END AS group_level,
       coalesce(named_product, '*') AS product, coalesce(named_subgroup, '*') AS subgroup,
       count(*) AS members, count(*) FILTER (daily_return > 0) AS risers,
       count(*) FILTER (daily_return < 0) AS fallers, median(daily_return) AS median_return
FROM moves
GROUP BY value_day, ROLLUP (named_product, named_subgroup)
