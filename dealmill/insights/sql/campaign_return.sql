WITH credited AS (
    SELECT
        first_campaign_id AS campaign_id, lead_id, reached_opportunity,
        if(reached_closed_won, opp_amount, NULL) / count(*) OVER (PARTITION BY converted_opp_id) AS revenue_share
    FROM fct_funnel
    WHERE first_campaign_id IS NOT NULL
)
SELECT
    campaign_id, channel, cost,
    count(lead_id) AS leads,
    count(*) FILTER (reached_opportunity) AS conversions,
    ifnull(sum(revenue_share), 0) AS won_revenue,
    cost / nullif(leads, 0) AS cost_per_lead,
    (won_revenue - cost) / nullif(cost, 0) AS return_on_cost
FROM stg_campaigns
LEFT JOIN credited USING (campaign_id)
GROUP BY campaign_id, channel, cost
