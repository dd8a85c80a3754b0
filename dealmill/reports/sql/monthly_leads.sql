SELECT
    date_trunc('month', lead_created_at)::DATE AS month,
    count(*) AS new_leads,
    count(*) FILTER (reached_mql) AS mqls,
    count(*) FILTER (reached_opportunity) AS converted
FROM fct_funnel
GROUP BY ALL
ORDER BY month NULLS LAST
