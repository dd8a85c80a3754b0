SELECT
    usage_month,
    count(DISTINCT account_id) AS active_accounts,
    sum(active_users)::BIGINT AS active_users,
    sum(total_events)::BIGINT AS total_events
FROM fct_product_usage
GROUP BY ALL
ORDER BY usage_month
