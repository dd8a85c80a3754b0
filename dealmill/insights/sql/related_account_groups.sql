-- By brute force: every account lists all that it can reach.
WITH RECURSIVE held AS (
    SELECT DISTINCT
        account_id, kind, lower(regexp_replace(given, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS held
    FROM (
        SELECT account_id, 'name' AS kind, name AS given FROM stg_accounts
        UNION ALL SELECT account_id, 'email', email FROM stg_contacts
        UNION ALL SELECT account_id, 'email', email FROM stg_product_users
    )
    SEMI JOIN stg_accounts USING (account_id)
), links AS (
    SELECT DISTINCT one.account_id AS reached, other.account_id AS neighbour
    FROM held AS one
    JOIN held AS other USING (kind, held)
    WHERE one.held <> ''
), reach(account_id, reached) AS (
    SELECT account_id, account_id FROM stg_accounts
    UNION
    SELECT account_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT reach.account_id, min(reached) AS group_id, count(*) AS group_size, ifnull(sum(arr), 0)::BIGINT AS group_arr
FROM reach
JOIN stg_accounts AS member ON member.account_id = reached
GROUP BY ALL
