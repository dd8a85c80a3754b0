SELECT
    first_campaign_channel AS channel,
    count(*) AS leads_touched,
    count(*) FILTER (reached_opportunity) AS conversions,
    sum(won_value)::BIGINT AS revenue_influenced,
    conversions / leads_touched AS conversion_rate_pct
FROM valued_leads
WHERE channel IS NOT NULL
GROUP BY channel
ORDER BY revenue_influenced DESC, channel
