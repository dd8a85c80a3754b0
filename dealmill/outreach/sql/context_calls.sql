SELECT
    account_id, (row_number() OVER briefing)::INT AS position,
    call_id, call_date, call_type, duration_minutes, next_steps_mentioned,
    buying_signal_mentions, risk_mentions, objection_mentions, competitor_mentions, pricing_mentions
FROM fct_calls
SEMI JOIN stg_accounts USING (account_id)
WINDOW briefing AS (PARTITION BY account_id ORDER BY call_date DESC, call_id)
