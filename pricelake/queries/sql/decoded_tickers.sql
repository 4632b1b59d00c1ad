-- Every ticker of the log, percent-decoded once. In a ticker that is not valid UTF-8, each byte
-- above 127 is taken to be invalid on its own.
SELECT DISTINCT parameter_value AS ticker,
       coalesce(
           try(url_decode(parameter_value)),
           url_decode(regexp_replace(parameter_value, '%[89A-F][0-9A-F]', '%EF%BF%BD', 'gi'))
       ) AS symbol
FROM security_parameter_log
WHERE parameter_id = 21
