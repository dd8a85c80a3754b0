WITH cases AS (
    SELECT
        snapshot_date AS quarter, snapshot.stage, snapshot.amount,
        (is_closed AND is_won AND date_trunc('quarter', close_date) = snapshot_date) IS TRUE AS won
    FROM fct_deal_snapshots AS snapshot
    JOIN stg_opportunities USING (opp_id)
    WHERE month(snapshot_date) % 3 = 1 AND snapshot_date < date_trunc('quarter', :as_of)
)
SELECT
    quarter, stage,
    count(*) AS open_deals,
    ifnull(sum(amount), 0)::BIGINT AS open_amount,
    count(*) FILTER (won) AS won_deals,
    ifnull(sum(amount) FILTER (won), 0)::BIGINT AS won_amount,
    (sum(open_deals) OVER so_far - open_deals)::BIGINT AS past_cases,
    (sum(won_deals) OVER so_far - won_deals) / nullif(past_cases, 0) AS win_rate,
    open_amount * win_rate AS forecast_amount,
    forecast_amount / nullif(won_amount, 0) AS forecast_ratio
FROM cases
GROUP BY quarter, stage
WINDOW so_far AS (PARTITION BY stage ORDER BY quarter)
