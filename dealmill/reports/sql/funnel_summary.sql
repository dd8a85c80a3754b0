SELECT
    count(*) AS total_leads,
    count(*) FILTER (reached_mql) AS mqls,
    count(*) FILTER (reached_sql) AS sqls,
    count(*) FILTER (reached_opportunity) AS opportunities,
    count(*) FILTER (reached_closed_won) AS closed_won,
    mqls / nullif(total_leads, 0) AS lead_to_mql_pct,
    sqls / nullif(mqls, 0) AS mql_to_sql_pct,
    opportunities / nullif(sqls, 0) AS sql_to_opp_pct,
    closed_won / nullif(opportunities, 0) AS opp_to_won_pct
FROM fct_funnel
