SELECT
    account_segment,
    avg(cycle_days) FILTER (is_won) AS avg_won_cycle_days,
    avg(cycle_days) FILTER (stage = 'Closed Lost') AS avg_lost_cycle_days,
    avg(amount) FILTER (is_won) AS avg_won_amount
FROM fct_opportunities
WHERE is_closed
GROUP BY ALL
ORDER BY avg_won_cycle_days, account_segment
