SELECT
    engagement_tier,
    count(DISTINCT account_id) AS accounts,
    floor(avg(total_events) + 0.5) AS avg_events,
    floor(avg(10 * active_users) + 0.5) / 10 AS avg_users,
    floor(avg(10 * unique_features_used) + 0.5) / 10 AS avg_features
FROM fct_product_usage
GROUP BY engagement_tier
ORDER BY list_position(['Power User', 'Regular', 'Occasional', 'Rare'], engagement_tier)
