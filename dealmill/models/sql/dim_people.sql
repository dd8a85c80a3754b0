WITH actions(kind, id, opp_id, moment) AS (
    SELECT 'contact', contact_id, opp_id, NULL FROM stg_contact_roles
    UNION ALL SELECT 'lead', lead_id, NULL, activity_date FROM stg_lead_activities
    UNION ALL SELECT 'user', product_user_id, NULL, event_timestamp FROM stg_product_events
)
SELECT
    ifnull(nullif(address, 'nobody@nowhere.invalid'), kind || ':' || id) AS person_key,
    any_value(account_id ORDER BY kind, id) AS account_id,
    count(DISTINCT id) FILTER (kind = 'contact') AS contact_records,
    count(DISTINCT id) FILTER (kind = 'lead') AS lead_records,
    count(DISTINCT id) FILTER (kind = 'user') AS user_records,
    count(DISTINCT opp_id) AS deal_count,
    count(moment) FILTER (kind = 'lead') AS total_activities,
    count(moment) FILTER (kind = 'user') AS total_events,
    max(moment) AS last_active_at
FROM person_records
LEFT JOIN actions USING (kind, id)
GROUP BY person_key
