SELECT
    owner_id,
    count(*) AS total_opportunities,
    count(*) FILTER (NOT is_closed) AS open_opportunities,
    count(*) FILTER (is_won) AS won_deals,
    count(*) FILTER (stage = 'Closed Lost') AS lost_deals,
    ifnull(sum(amount) FILTER (NOT is_closed), 0)::BIGINT AS open_amount,
    ifnull(sum(amount) FILTER (is_won), 0)::BIGINT AS closed_won_revenue,
    ifnull(sum(amount) FILTER (forecast_category = 'Commit'), 0)::BIGINT AS commit_amount,
    ifnull(sum(amount) FILTER (forecast_category = 'Best Case'), 0)::BIGINT AS best_case_amount,
    avg(amount) FILTER (is_won) AS avg_deal_size,
    ifnull(floor(1000 * won_deals / nullif(count(*) FILTER (is_closed), 0) + 0.5) / 1000, 0) AS win_rate,
    count(DISTINCT account_id) AS accounts_worked
FROM stg_opportunities
GROUP BY owner_id
