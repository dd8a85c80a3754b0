SELECT
    sized_accounts.* EXCLUDE (segment),
    ifnull(COLUMNS('^(.*_opportunities|open_amount|closed_won_revenue)$'), 0) AS '\1',
    avg_won_deal_size, first_opp_date, last_opp_date,
    ifnull(COLUMNS('^((contact|champion|economic_buyer)_count)$'), 0) AS '\1',
    segment
FROM sized_accounts
LEFT JOIN account_deal_stats USING (account_id)
LEFT JOIN account_contact_stats USING (account_id)
