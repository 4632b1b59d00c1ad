WITH RECURSIVE traits AS (
    SELECT security_id, unnest(['id', 'name', 'ticker']) AS field,
           lower(trim(unnest([main_id, name, symbol]), ' ')) AS trait
    FROM security_master
    LEFT JOIN {{current_values}} USING (security_id)
    LEFT JOIN {{decoded_tickers}} USING (ticker)
),
links AS (
    SELECT DISTINCT a.security_id AS one, b.security_id AS other
    FROM traits a JOIN traits b USING (field, trait)
    WHERE trait <> ''
),
reach AS (
    SELECT security_id, security_id AS member FROM security_master
    UNION
    SELECT security_id, other FROM reach JOIN links ON one = member
)
SELECT security_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY security_id
