WITH keyed(table_name, column_name) AS (
    VALUES ('accounts', 'account_id'), ('stage_history', 'stage_history_id'), ('contacts', 'contact_id'),
        ('contact_roles', 'contact_role_id'), ('leads', 'lead_id'), ('calls', 'call_id'),
        ('call_trackers', 'tracker_id'), ('campaigns', 'campaign_id'), ('lead_activities', 'activity_id'),
        ('product_users', 'product_user_id'), ('product_events', 'event_id')
), linked AS (
    VALUES ('opportunities', 'account_id'), ('contacts', 'account_id'), ('product_users', 'account_id'),
        ('call_trackers', 'call_id'), ('lead_activities', 'lead_id')
), declared AS (
    SELECT 'not_null' AS rule, * FROM keyed
    UNION ALL SELECT 'unique', * FROM keyed WHERE table_name <> 'product_users'
    UNION ALL SELECT 'relationships', * FROM linked
)
SELECT declared.*, count(n_records) AS failures, failures > 0 AS should_warn, failures > 0 AS should_error
FROM declared
LEFT JOIN quality_violations USING (rule, table_name, column_name)
GROUP BY rule, table_name, column_name
