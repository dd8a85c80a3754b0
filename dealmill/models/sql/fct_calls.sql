SELECT
    stg_calls.* EXCLUDE (opp_id, owner_id),
    opp_id, deal.name AS opp_name, stage AS opp_stage, amount AS opp_amount, forecast_category,
    account_id, account.name AS account_name, industry, region, stg_calls.owner_id,
    ifnull(COLUMNS('^(unique_.*|(total|competitor|pricing|risk|security)_mentions)$'), 0) AS '\1',
    ifnull(COLUMNS('^((buying_signal|objection|technical)_mentions)$'), 0) AS '\1'
FROM stg_calls
LEFT JOIN call_topic_summary USING (call_id)
LEFT JOIN stg_opportunities AS deal USING (opp_id)
LEFT JOIN stg_accounts AS account USING (account_id)
