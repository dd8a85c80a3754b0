SELECT
    lead_source,
    count(*) AS deals,
    count(*) FILTER (is_won) AS won,
    sum(won_value)::BIGINT AS won_revenue,
    won / nullif(count(*) FILTER (is_closed), 0) AS win_rate_pct,
    avg(cycle_days) FILTER (is_won) AS avg_cycle_days
FROM valued_deals
WHERE lead_source IS NOT NULL
GROUP BY lead_source
ORDER BY won_revenue DESC, lead_source
