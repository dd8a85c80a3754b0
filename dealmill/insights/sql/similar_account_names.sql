-- By brute force: every pair that shares any trigram is counted.
WITH texts AS (
    SELECT original, trim(regexp_replace(lower(original), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS plain
    FROM (SELECT company AS original FROM leads UNION SELECT name FROM accounts)
), members AS (
    SELECT original, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT original, list_distinct([plain[i : i + 2] FOR i IN range(1, length(plain) - 1)]) AS grams FROM texts)
), pairs AS (
    SELECT typed.original AS company, known.original AS name, typed.size * known.size AS sizes, count(*) AS shared
    FROM (FROM members SEMI JOIN leads ON company = original) AS typed
    JOIN (FROM members SEMI JOIN accounts ON name = original) AS known USING (gram)
    GROUP BY ALL
)
SELECT
    company,
    (row_number() OVER (PARTITION BY company ORDER BY shared * shared / sizes DESC, account_id))::INT AS match_rank,
    account_id,
    name AS account_name,
    shared / sqrt(sizes) AS similarity
FROM pairs
JOIN accounts USING (name)
WHERE 25 * shared * shared >= 16 * sizes
QUALIFY match_rank <= 3
