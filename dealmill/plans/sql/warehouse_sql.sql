WITH dated_calls AS (
    SELECT account_id, date_trunc('month', call_date)::DATE AS month, opp_id FROM fct_calls
), months AS (
    SELECT account_id, month FROM dated_calls UNION SELECT account_id, usage_month FROM fct_product_usage
), attention AS (
    SELECT account_id, month, count(*) AS calls, count(DISTINCT opp_id) AS deals_called FROM dated_calls GROUP BY ALL
), wins AS (
    SELECT called.account_id, month, sum(amount)::BIGINT AS won_amount
    FROM (SELECT DISTINCT * FROM dated_calls) AS called JOIN fct_opportunities USING (opp_id)
    WHERE is_won
    GROUP BY ALL
)
SELECT
    account_id, month, name AS account_name,
    ifnull(calls, 0) AS calls, ifnull(deals_called, 0) AS deals_called, ifnull(won_amount, 0) AS won_amount,
    ifnull(total_events, 0) AS total_events, ifnull(active_users, 0) AS active_users
FROM months
LEFT JOIN attention USING (account_id, month)
LEFT JOIN wins USING (account_id, month)
LEFT JOIN (SELECT *, usage_month AS month FROM fct_product_usage) USING (account_id, month)
LEFT JOIN stg_accounts USING (account_id)
WHERE account_id IS NOT NULL
