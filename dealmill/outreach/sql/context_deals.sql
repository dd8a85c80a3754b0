SELECT
    account_id, (row_number() OVER briefing)::INT AS position,
    opp_id, opp_name, stage, amount, close_date, forecast_category, next_step, competitor, loss_reason, total_calls,
    buying_signal_mentions, risk_mentions, objection_mentions, pricing_mentions
FROM fct_opportunities
SEMI JOIN stg_accounts USING (account_id)
WINDOW briefing AS (PARTITION BY account_id ORDER BY is_closed NULLS LAST, close_date DESC, opp_id)
