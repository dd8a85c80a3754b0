SELECT
    engagement_bucket,
    count(*) AS lead_count,
    count(*) FILTER (reached_opportunity) AS converted,
    converted / lead_count AS conversion_rate_pct
FROM fct_funnel
ASOF JOIN (
    VALUES (0, '0 activities'), (1, '1-3 activities'), (4, '4-7 activities'),
        (8, '8-15 activities'), (16, '15+ activities')
) AS bucket(fewest, engagement_bucket) ON total_activities >= fewest
GROUP BY engagement_bucket, fewest
ORDER BY fewest
