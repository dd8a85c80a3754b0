SELECT
    account_id,
    count(*) AS contact_count,
    count(*) FILTER (role = 'Champion') AS champion_count,
    count(*) FILTER (role = 'Economic Buyer') AS economic_buyer_count
FROM stg_contacts
GROUP BY ALL
