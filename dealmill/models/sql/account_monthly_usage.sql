SELECT
    account_id,
    make_date(year(event_timestamp), month(event_timestamp), 1) AS usage_month,
    count(DISTINCT product_user_id) AS active_users,
    count(*) AS total_events,
    count(DISTINCT feature) AS unique_features_used,
    count(*) FILTER (feature = 'API') AS api_events,
    count(*) FILTER (feature = 'Reports') AS report_events,
    count(*) FILTER (feature = 'Dashboard Builder') AS dashboard_events,
    count(*) FILTER (feature = 'Integrations') AS integration_events,
    count(*) FILTER (feature = 'Workflow Automation') AS automation_events,
    count(*) FILTER (feature = 'Data Export') AS export_events,
    count(*) FILTER (action = 'create') AS create_actions,
    count(*) FILTER (action = 'view') AS view_actions
FROM stg_product_events
GROUP BY ALL
