WITH judged(table_name, complete, in_order, in_time) AS (
    SELECT 'accounts', account_id NOTNULL, true, true FROM accounts
    UNION ALL SELECT 'opportunities', opp_id NOTNULL AND account_id NOTNULL, created_date <= close_date, true
        FROM opportunities
    UNION ALL SELECT 'stage_history', stage_history_id NOTNULL AND opp_id NOTNULL AND stage NOTNULL, true, true
        FROM stage_history
    UNION ALL SELECT 'contacts', contact_id NOTNULL AND account_id NOTNULL, true, true FROM contacts
    UNION ALL SELECT 'contact_roles', contact_role_id NOTNULL AND contact_id NOTNULL AND opp_id NOTNULL, true, true
        FROM contact_roles
    UNION ALL SELECT 'leads', lead_id NOTNULL, true, true FROM leads
    UNION ALL SELECT 'calls', call_id NOTNULL, true, call_date <= :as_of FROM calls
    UNION ALL SELECT 'call_trackers', tracker_id NOTNULL AND call_id NOTNULL AND tracker_name NOTNULL, true, true
        FROM call_trackers
    UNION ALL SELECT 'campaigns', campaign_id NOTNULL, true, true FROM campaigns
    UNION ALL SELECT 'lead_activities', activity_id NOTNULL AND lead_id NOTNULL, true, activity_date <= :as_of
        FROM lead_activities
    UNION ALL SELECT 'product_users', product_user_id NOTNULL AND account_id NOTNULL, true, true FROM product_users
    UNION ALL SELECT 'product_events', event_id NOTNULL AND product_user_id NOTNULL, true, event_timestamp <= :as_of
        FROM product_events
), counted AS (
    SELECT
        table_name,
        CASE
            WHEN NOT complete OR in_order IS NULL OR in_time IS NULL THEN 'missing_field'
            WHEN NOT in_order THEN 'bad_dates'
            WHEN NOT in_time THEN 'future'
            ELSE 'kept'
        END AS outcome,
        count(*) AS row_count
    FROM judged
    GROUP BY ALL
), chosen(table_name, outcome, survivors) AS (
    SELECT 'opportunities', 'kept', count(*) FROM stg_opportunities
    UNION ALL SELECT 'contact_roles', 'kept', count(*) FROM stg_contact_roles
    UNION ALL SELECT 'product_users', 'kept', count(*) FROM stg_product_users
)
SELECT table_name, outcome, ifnull(survivors, row_count) AS row_count FROM counted NATURAL LEFT JOIN chosen
UNION ALL
SELECT table_name, 'superseded', row_count - survivors FROM counted NATURAL JOIN chosen WHERE row_count > survivors
