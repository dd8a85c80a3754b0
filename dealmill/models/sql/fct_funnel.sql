WITH outcome AS (
    SELECT opp_id AS converted_opp_id, COLUMNS('^(stage|amount|is_.*)$') AS 'opp_\1', COLUMNS('^(.*_date)$') AS 'opp_\1'
    FROM stg_opportunities
)
SELECT
    lead_id, first_name, last_name, email, company,
    COLUMNS('^(source|status|score|created_at)$') AS 'lead_\1',
    converted_opp_id, converted_account_id, converted_date,
    converted_opp_id IS NOT NULL AS is_converted,
    ifnull(COLUMNS('^(total_activities|campaigns_touched)$'), 0) AS '\1',
    first_activity_date, last_activity_date,
    ifnull(COLUMNS('^(form_fills|email_clicks|webinars_attended|content_downloads)$'), 0) AS '\1',
    COLUMNS('^first_campaign_'),
    COLUMNS('^opp_'),
    status IN ('MQL', 'SQL', 'Converted') IS TRUE AS reached_mql,
    status IN ('SQL', 'Converted') IS TRUE AS reached_sql,
    is_converted AS reached_opportunity,
    opp_is_won IS TRUE AS reached_closed_won
FROM stg_leads
LEFT JOIN lead_touch_summary USING (lead_id)
LEFT JOIN outcome USING (converted_opp_id)
