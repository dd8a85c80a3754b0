SELECT
    context_summary.*,
    context_usage.* EXCLUDE (account_id),
    ifnull(call_count, 0) AS call_count, ifnull(lead_count, 0) AS lead_count, top_opp_id, latest_call_id, top_lead_id
FROM context_summary
LEFT JOIN context_usage USING (account_id)
LEFT JOIN (SELECT account_id, opp_id AS top_opp_id FROM context_deals WHERE position = 1) USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS call_count, arg_min(call_id, position) AS latest_call_id
    FROM context_calls
    GROUP BY ALL
) USING (account_id)
LEFT JOIN (
    SELECT account_id, count(*) AS lead_count, arg_min(lead_id, position) AS top_lead_id
    FROM context_leads
    GROUP BY ALL
) USING (account_id)
