FROM (
    SELECT 'accounts', 'account_id', account_id FROM accounts
    UNION ALL SELECT 'stage_history', 'stage_history_id', stage_history_id FROM stage_history
    UNION ALL SELECT 'contacts', 'contact_id', contact_id FROM contacts
    UNION ALL SELECT 'contact_roles', 'contact_role_id', contact_role_id FROM contact_roles
    UNION ALL SELECT 'leads', 'lead_id', lead_id FROM leads
    UNION ALL SELECT 'calls', 'call_id', call_id FROM calls
    UNION ALL SELECT 'call_trackers', 'tracker_id', tracker_id FROM call_trackers
    UNION ALL SELECT 'campaigns', 'campaign_id', campaign_id FROM campaigns
    UNION ALL SELECT 'lead_activities', 'activity_id', activity_id FROM lead_activities
    UNION ALL SELECT 'product_users', 'product_user_id', product_user_id FROM product_users
    UNION ALL SELECT 'product_events', 'event_id', event_id FROM product_events
) AS keys(table_name, column_name, bad_value)
