SELECT loss_reason, count(*) AS deal_count, sum(amount)::BIGINT AS total_amount_lost, avg(amount) AS avg_deal_size
FROM fct_opportunities
WHERE stage = 'Closed Lost' AND loss_reason IS NOT NULL
GROUP BY ALL
ORDER BY deal_count DESC, loss_reason
