SELECT forecast_category, count(*) AS deal_count, sum(amount)::BIGINT AS total_amount, avg(amount) AS avg_deal_size
FROM fct_opportunities
WHERE NOT is_closed OR forecast_category = 'Closed'
GROUP BY forecast_category
ORDER BY list_position(['Closed', 'Commit', 'Best Case', 'Pipeline', 'Omitted'], forecast_category), 1 NULLS FIRST
