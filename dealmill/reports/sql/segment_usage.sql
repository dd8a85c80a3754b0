SELECT
    account_segment,
    count(DISTINCT account_id) AS accounts,
    floor(avg(total_events) + 0.5) AS avg_events,
    floor(avg(10 * active_users) + 0.5) / 10 AS avg_users,
    floor(avg(10 * unique_features_used) + 0.5) / 10 AS avg_features,
    sum(api_events)::BIGINT AS total_api_events,
    sum(automation_events)::BIGINT AS total_automation_events
FROM fct_product_usage
GROUP BY ALL
ORDER BY avg_events DESC, account_segment
