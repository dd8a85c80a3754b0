WITH people AS (
    SELECT feed, id, lower(regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address
    FROM (
        SELECT 'contacts', contact_id, email FROM contacts
        UNION ALL SELECT 'leads', lead_id, email FROM leads
        UNION ALL SELECT 'product_users', product_user_id, email FROM product_users
    ) AS records(feed, id, email)
), requests AS (
    SELECT address
    FROM people
    WHERE feed = 'leads' AND id IN (SELECT lead_id FROM lead_activities WHERE activity_type = 'Unsubscribe')
        AND address LIKE '%@%' AND address <> 'nobody@nowhere.invalid'
), owned(table_name, feed, id, address) AS (
    SELECT feed, * FROM people
    UNION ALL SELECT 'contact_roles', 'contacts', contact_id, NULL FROM contact_roles
    UNION ALL SELECT 'lead_activities', 'leads', lead_id, NULL FROM lead_activities
    UNION ALL SELECT 'product_events', 'product_users', product_user_id, NULL FROM product_events
), remaining AS (
    FROM owned
    ANTI JOIN requests USING (address)
    ANTI JOIN (FROM people SEMI JOIN requests USING (address)) USING (feed, id)
)
SELECT table_name, count(feed) AS row_count
FROM unnest(['contacts', 'leads', 'product_users', 'contact_roles', 'lead_activities', 'product_events'])
    AS feeds(table_name)
LEFT JOIN remaining USING (table_name)
GROUP BY ALL
