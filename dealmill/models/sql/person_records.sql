SELECT *, lower(regexp_replace(email, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS address
FROM (
    SELECT 'contact', contact_id, account_id, email FROM stg_contacts
    UNION ALL SELECT 'lead', lead_id, converted_account_id, email FROM stg_leads
    UNION ALL SELECT 'user', product_user_id, account_id, email FROM stg_product_users
) AS records(kind, id, account_id, email)
