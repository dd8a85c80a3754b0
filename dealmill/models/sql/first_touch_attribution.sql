WITH earliest AS (
    SELECT lead_id, first(campaign_id ORDER BY activity_date, activity_id, campaign_id) AS campaign_id
    FROM stg_lead_activities
    SEMI JOIN stg_campaigns USING (campaign_id)
    GROUP BY lead_id
)
SELECT lead_id, COLUMNS('^(?:campaign_)?(id|name|channel|type|cost)$') AS 'first_campaign_\1'
FROM earliest
JOIN stg_campaigns USING (campaign_id)
