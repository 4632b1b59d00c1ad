-- The prices that the document runs write, numbered in order of writing.
SELECT run_ts, security_id, value_date, price_lc, currency, source, payload_id,
       row_number() OVER (ORDER BY run_ts, payload_id, months) AS seq
FROM {{document_candidates}}
WHERE error IS NULL
