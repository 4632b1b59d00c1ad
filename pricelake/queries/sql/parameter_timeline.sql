WITH spans AS (
    SELECT * FROM security_parameter_log WHERE valid_from <= coalesce(valid_to, valid_from)
),
turning_points AS (
    SELECT security_id, parameter_id, valid_from AS first_day FROM spans
    UNION
    SELECT security_id, parameter_id, valid_to + 1 FROM spans WHERE valid_to IS NOT NULL
),
winners AS (
    SELECT t.*, s.parameter_value, s.valid_from IS NOT NULL AS covered
    FROM turning_points t
    LEFT JOIN spans s
      ON s.security_id = t.security_id AND s.parameter_id = t.parameter_id
     AND first_day BETWEEN valid_from AND coalesce(valid_to, DATE 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY t.security_id, t.parameter_id, first_day
        ORDER BY valid_from DESC, parameter_value DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM winners
    WINDOW history AS (PARTITION BY security_id, parameter_id ORDER BY first_day)
    QUALIFY covered IS DISTINCT FROM lag(covered) OVER history
         OR parameter_value IS DISTINCT FROM lag(parameter_value) OVER history
)
SELECT security_id, parameter_id, first_day,
       lead(first_day) OVER (PARTITION BY security_id, parameter_id ORDER BY first_day) - 1
           AS last_day,
       parameter_value
FROM changes
QUALIFY covered
