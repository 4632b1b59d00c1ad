WITH finite AS (SELECT * FROM observations WHERE isfinite(price_lc))
SELECT known_day, security_id, value_date, price_lc, seq
FROM (SELECT DISTINCT run_ts::DATE AS known_day FROM finite)
JOIN finite ON run_ts::DATE <= known_day
QUALIFY row_number() OVER (
    PARTITION BY known_day, security_id ORDER BY value_date DESC, seq DESC
) = 1
