SELECT
    lead_source,
    count(*) AS total_leads,
    count(*) FILTER (reached_mql) AS mqls,
    count(*) FILTER (reached_opportunity) AS converted,
    count(*) FILTER (reached_closed_won) AS won,
    sum(won_value)::BIGINT AS won_revenue,
    converted / total_leads AS conversion_rate_pct
FROM valued_leads
WHERE lead_source IS NOT NULL
GROUP BY lead_source
ORDER BY total_leads DESC, lead_source
