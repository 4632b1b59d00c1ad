SELECT payload_id,
       body.regexp_replace('(?is)<script[^>]*>.*?</script>', ' ', 'g')
           .regexp_replace('(?is)<style[^>]*>.*?</style>', ' ', 'g')
           .regexp_replace('<[^>]+>', chr(10), 'g')
           .replace('&amp;', '&')
           .regexp_replace('[ \t]+', ' ', 'g') AS page_text
FROM {{responses}}
WHERE kind IN ('fund_page', 'coin_page')
