SELECT
    account_id,
    count(*) AS total_opportunities,
    count(*) FILTER (NOT is_closed) AS open_opportunities,
    count(*) FILTER (is_won) AS won_opportunities,
    count(*) FILTER (stage = 'Closed Lost') AS lost_opportunities,
    ifnull(sum(amount) FILTER (NOT is_closed), 0)::BIGINT AS open_amount,
    ifnull(sum(amount) FILTER (is_won), 0)::BIGINT AS closed_won_revenue,
    avg(amount) FILTER (is_won) AS avg_won_deal_size,
    min(created_date) AS first_opp_date,
    max(created_date) AS last_opp_date
FROM stg_opportunities
GROUP BY ALL
