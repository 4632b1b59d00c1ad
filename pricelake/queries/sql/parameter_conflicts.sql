WITH entries AS (
    SELECT *, row_number() OVER () AS number,
           coalesce(valid_from, DATE '-infinity') AS first_day,
           coalesce(valid_to, DATE 'infinity') AS last_day
    FROM (SELECT *, count(*) AS copies FROM security_parameter_log GROUP BY ALL ORDER BY ALL)
),
conflicts AS (
    SELECT security_id, parameter_id, count(*) AS pairs
    FROM entries a JOIN entries b USING (security_id, parameter_id)
    WHERE a.number < b.number
      AND a.parameter_value IS DISTINCT FROM b.parameter_value
      AND greatest(a.first_day, b.first_day) <= least(a.last_day, b.last_day)
    GROUP BY ALL
)
SELECT security_id, parameter_id, sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (last_day < first_day) AS inverted_rows,
       coalesce(max(pairs), 0) AS conflicting_pairs
FROM entries LEFT JOIN conflicts USING (security_id, parameter_id)
GROUP BY security_id, parameter_id
HAVING repeated_rows + inverted_rows + conflicting_pairs > 0
