SELECT
    account_segment,
    engagement_tier,
    count(DISTINCT account_id) AS accounts,
    floor(avg(account_arr) + 0.5) AS avg_arr,
    floor(avg(total_events) + 0.5) AS avg_events
FROM fct_product_usage
WHERE account_arr > 0
GROUP BY ALL
ORDER BY account_segment, avg_arr DESC, engagement_tier
