SELECT security_id, parameter_id, parameter_value, valid_from, count(*) OVER one AS live_rows
FROM security_parameter_log
WHERE coalesce(valid_to >= DATE '2025-03-14', true)
WINDOW one AS (PARTITION BY security_id, parameter_id)
QUALIFY row_number() OVER (
    one ORDER BY valid_from DESC NULLS LAST, parameter_value DESC NULLS LAST
) = 1
