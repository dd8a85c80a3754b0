SELECT
    account_name, account_segment, account_arr,
    sum(total_events)::BIGINT AS total_events,
    max(active_users) AS peak_users,
    floor(avg(unique_features_used) + 0.5) AS avg_features,
    max(engagement_tier) AS latest_tier
FROM fct_product_usage
WHERE account_name IS NOT NULL
GROUP BY ALL
ORDER BY 4 DESC, account_name, account_segment, account_arr NULLS LAST
LIMIT 25
