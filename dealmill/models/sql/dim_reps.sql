SELECT
    owner_id,
    'Rep ' || owner_id AS rep_name,
    ifnull(COLUMNS('^(.*_(opportunities|deals|amount|revenue))$'), 0) AS '\1',
    avg_deal_size,
    ifnull(COLUMNS('^(win_rate|accounts_worked|.*_calls)$'), 0) AS '\1',
    avg_call_duration, avg_talk_ratio, avg_questions_per_call
FROM (SELECT DISTINCT owner_id FROM stg_accounts WHERE owner_id IS NOT NULL)
LEFT JOIN rep_deal_metrics USING (owner_id)
LEFT JOIN rep_call_metrics USING (owner_id)
