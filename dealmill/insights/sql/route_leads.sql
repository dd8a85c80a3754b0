WITH addresses AS (
    SELECT *, split_part(address, '@', -1) AS domain FROM person_records WHERE domain <> ''
), held AS (
    SELECT DISTINCT account_id, address, domain
    FROM addresses SEMI JOIN stg_accounts USING (account_id) WHERE kind <> 'lead'
), majorities AS (
    SELECT account_id, domain FROM held AS own GROUP BY account_id, domain
    HAVING 2 * count(*) > (SELECT count(DISTINCT address) FROM held WHERE domain = own.domain)
), fits(lead_id, place, method, account_id) AS (
    SELECT id, 1, 'email', held.account_id FROM addresses JOIN held USING (address) WHERE kind = 'lead'
    UNION ALL
    SELECT id, 2, 'domain', majorities.account_id FROM addresses JOIN majorities USING (domain) WHERE kind = 'lead'
    UNION ALL
    SELECT lead_id, 3, 'company', account_id
    FROM stg_leads JOIN stg_accounts
        ON lower(regexp_replace(company, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            = nullif(lower(regexp_replace(name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')
), best AS (
    FROM fits JOIN stg_accounts USING (account_id) QUALIFY place = min(place) OVER (PARTITION BY lead_id)
)
SELECT
    lead_id,
    ifnull(min(method), 'none') AS method,
    count(account_id) AS candidates,
    if(candidates = 1, min(account_id), NULL) AS account_id,
    if(candidates = 1, min(owner_id), NULL) AS owner_id
FROM stg_leads
LEFT JOIN best USING (lead_id)
WHERE converted_opp_id IS NULL AND converted_account_id IS NULL
GROUP BY lead_id
