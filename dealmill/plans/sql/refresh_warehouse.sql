WITH views(table_name, row_count, column_count) AS (
    SELECT 'stg_accounts', count(*), 8 FROM stg_accounts
    UNION ALL SELECT 'stg_opportunities', count(*), 18 FROM stg_opportunities
    UNION ALL SELECT 'stg_stage_history', count(*), 6 FROM stg_stage_history
    UNION ALL SELECT 'stg_contacts', count(*), 9 FROM stg_contacts
    UNION ALL SELECT 'stg_contact_roles', count(*), 5 FROM stg_contact_roles
    UNION ALL SELECT 'stg_leads', count(*), 12 FROM stg_leads
    UNION ALL SELECT 'stg_calls', count(*), 13 FROM stg_calls
    UNION ALL SELECT 'stg_call_trackers', count(*), 5 FROM stg_call_trackers
    UNION ALL SELECT 'stg_campaigns', count(*), 9 FROM stg_campaigns
    UNION ALL SELECT 'stg_lead_activities', count(*), 6 FROM stg_lead_activities
    UNION ALL SELECT 'stg_product_users', count(*), 8 FROM stg_product_users
    UNION ALL SELECT 'stg_product_events', count(*), 6 FROM stg_product_events
), marts(table_name, row_count, column_count, total) AS (
    SELECT 'dim_accounts', count(*), 21, sum(closed_won_revenue) FROM dim_accounts
    UNION ALL SELECT 'dim_reps', count(*), 18, sum(closed_won_revenue) FROM dim_reps
    UNION ALL SELECT 'fct_calls', count(*), 31, sum(total_mentions) FROM fct_calls
    UNION ALL SELECT 'fct_funnel', count(*), 36, sum(total_activities) FROM fct_funnel
    UNION ALL SELECT 'fct_opportunities', count(*), 49, sum(amount) FROM fct_opportunities
    UNION ALL SELECT 'fct_product_usage', count(*), 20, sum(total_events) FROM fct_product_usage
)
SELECT 'marts' AS layer, * EXCLUDE (total), ifnull(total, 0)::BIGINT AS control_total FROM marts
UNION ALL SELECT 'staging', *, NULL FROM views
