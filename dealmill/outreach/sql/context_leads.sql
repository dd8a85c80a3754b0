SELECT
    account_id, (row_number() OVER briefing)::INT AS position,
    lead_id, first_name, last_name, email, lead_source, lead_status, lead_score, total_activities, campaigns_touched,
    email_clicks, webinars_attended, content_downloads, first_campaign_name, first_campaign_channel
FROM fct_funnel
JOIN stg_accounts ON account_id = converted_account_id
WINDOW briefing AS (PARTITION BY account_id ORDER BY lead_score DESC NULLS LAST, lead_id)
