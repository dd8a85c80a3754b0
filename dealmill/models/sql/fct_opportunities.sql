SELECT
    deal.* EXCLUDE (account_id, owner_id, created_at) RENAME (name AS opp_name),
    account_id, account.name AS account_name, industry, employee_count, arr AS account_arr, region,
    ifnull(segment, 'Enterprise') AS account_segment, deal.owner_id,
    ifnull(COLUMNS('^(.*_calls|total_call_minutes)$'), 0) AS '\1',
    avg_talk_ratio, avg_questions_per_call,
    ifnull(calls_with_next_steps, 0) AS calls_with_next_steps, first_call_date, last_call_date,
    ifnull(COLUMNS('^(.*_mentions)$'), 0) AS '\1',
    ifnull(COLUMNS('^(.*(stakeholder|champion|buyer|evaluator|sponsor|blocker|contact)_count)$'), 0) AS '\1',
    attributed_lead_id, attributed_lead_source,
    if(is_closed, close_date, CAST(:as_of AS DATE)) - created_date AS cycle_days,
    deal.created_at
FROM stg_opportunities AS deal
LEFT JOIN sized_accounts AS account USING (account_id)
LEFT JOIN deal_call_stats USING (opp_id)
LEFT JOIN deal_topic_mentions USING (opp_id)
LEFT JOIN deal_stakeholders USING (opp_id)
LEFT JOIN deal_lead_attribution USING (opp_id)
