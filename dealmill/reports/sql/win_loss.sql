SELECT
    if(is_won, 'Won', if(stage = 'Closed Lost', 'Lost', 'Open')) AS outcome,
    count(*) AS deal_count,
    sum(amount)::BIGINT AS total_amount,
    avg(amount) AS avg_deal_size,
    avg(cycle_days) AS avg_cycle_days,
    avg(total_calls) AS avg_calls_per_deal
FROM fct_opportunities
GROUP BY ALL
ORDER BY total_amount DESC, outcome
