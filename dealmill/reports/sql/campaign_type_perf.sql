SELECT
    first_campaign_type AS campaign_type,
    count(*) AS leads,
    count(*) FILTER (reached_mql) AS mqls,
    count(*) FILTER (reached_opportunity) AS converted,
    sum(won_value)::BIGINT AS revenue
FROM valued_leads
WHERE campaign_type IS NOT NULL
GROUP BY ALL
ORDER BY revenue DESC, campaign_type
