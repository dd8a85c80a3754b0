SELECT
    search_text,
    lower(regexp_replace(search_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS search_value,
    CASE
        WHEN contains(search_value, '@') THEN 'email'
        WHEN regexp_full_match(search_value, '\p{Nd}+') THEN 'id'
        ELSE 'name'
    END AS input_type,
    count(*) AS requests
FROM (SELECT company AS search_text FROM leads UNION ALL SELECT email FROM product_users)
WHERE search_text IS NOT NULL
GROUP BY search_text
