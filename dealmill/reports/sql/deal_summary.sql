SELECT
    count(*) AS total_opportunities,
    count(*) FILTER (NOT is_closed) AS open_deals,
    count(*) FILTER (is_won) AS won_deals,
    sum(open_value)::BIGINT AS open_amount,
    sum(won_value)::BIGINT AS closed_won_revenue,
    avg(amount) FILTER (is_won) AS avg_won_deal_size,
    avg(cycle_days) FILTER (is_won) AS avg_sales_cycle_days
FROM valued_deals
