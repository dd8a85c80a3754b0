SELECT
    account_id, name AS account_name, industry, arr AS account_arr, ifnull(segment, 'Enterprise') AS account_segment,
    usage_trend.* EXCLUDE (account_id),
    CASE
        WHEN total_events >= 100 AND unique_features_used >= 5 THEN 'Power User'
        WHEN total_events >= 30 THEN 'Regular'
        WHEN total_events >= 5 THEN 'Occasional'
        ELSE 'Rare'
    END AS engagement_tier
FROM usage_trend
LEFT JOIN sized_accounts USING (account_id)
