-- Everything about an account's email but its wording.
WITH ruled AS (
    SELECT
        account_id,
        list_position([top_opp_id NOTNULL, usage_month NOTNULL, top_lead_id NOTNULL, true], true) AS opening_rule,
        [
            [name, stage, '$' || format('{:,}', amount)],
            [name, engagement_tier, active_users::VARCHAR],
            [email, first_campaign_name],
            [name, industry]
        ][opening_rule] AS facts,
        list_position(
            [
                next_step <> '',
                deal.buying_signal_mentions > 0,
                talk.risk_mentions + talk.objection_mentions > 0,
                usage_trend_pct NOTNULL,
                true
            ],
            true
        ) AS reason_rule
    FROM account_context
    LEFT JOIN (FROM context_deals WHERE position = 1) AS deal USING (account_id)
    LEFT JOIN (FROM context_calls WHERE position = 1) AS talk USING (account_id)
    LEFT JOIN (FROM context_leads WHERE position = 1) USING (account_id)
    WHERE name <> ''
)
SELECT
    account_id,
    if(opening_rule IS NULL, 'no_context', 'drafted') AS status,
    opening_rule,
    array_to_string([ifnull(fact, 'unknown') FOR fact IN facts], '|') AS opening_facts,
    reason_rule
FROM stg_accounts
LEFT JOIN ruled USING (account_id)
