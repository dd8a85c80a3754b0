SELECT DISTINCT ON (account_id)
    account_id, usage_month, active_users, total_events, unique_features_used, usage_trend_pct, engagement_tier,
    api_events, dashboard_events, integration_events, automation_events
FROM fct_product_usage
SEMI JOIN stg_accounts USING (account_id)
ORDER BY account_id, usage_month DESC
