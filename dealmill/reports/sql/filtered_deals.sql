SELECT opp_id, opp_name, account_name, account_segment, stage, amount, close_date, total_calls, competitor, cycle_days
FROM fct_opportunities
ORDER BY amount DESC NULLS LAST, opp_id
LIMIT 50
