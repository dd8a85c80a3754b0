WITH used AS (
    SELECT
        account_id,
        sum(total_events) FILTER (date_diff('quarter', usage_month, :as_of) = 1)::BIGINT AS recent,
        sum(total_events) FILTER (date_diff('quarter', usage_month, :as_of) = 2)::BIGINT AS earlier
    FROM account_monthly_usage
    GROUP BY ALL
), heard AS (
    SELECT account_id, sum(risk_mentions)::BIGINT AS risks, sum(buying_signal_mentions)::BIGINT AS signals
    FROM fct_calls
    WHERE date_diff('quarter', call_date, :as_of) = 1
    GROUP BY ALL
)
SELECT
    account_id, segment, arr, open_amount, champion_count,
    ifnull(recent, 0) AS recent_events,
    ifnull(earlier, 0) AS prior_events,
    (recent_events - prior_events) / nullif(prior_events, 0) AS usage_change,
    CASE
        WHEN recent_events = 0 THEN if(prior_events = 0, 'inactive', 'silent')
        ELSE ['declining', 'steady', 'growing'][2 + sign(recent_events - prior_events)]
    END AS usage_state,
    ifnull(risks, 0) AS risk_mentions,
    ifnull(signals, 0) AS buying_signal_mentions
FROM dim_accounts
LEFT JOIN used USING (account_id)
LEFT JOIN heard USING (account_id)
WHERE arr > 0
