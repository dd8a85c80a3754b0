SELECT
    lead_id,
    count(*) AS total_activities,
    count(DISTINCT campaign_id) AS campaigns_touched,
    min(activity_date) AS first_activity_date,
    max(activity_date) AS last_activity_date,
    count(*) FILTER (activity_type = 'Form Fill') AS form_fills,
    count(*) FILTER (activity_type = 'Email Click') AS email_clicks,
    count(*) FILTER (activity_type = 'Webinar Attended') AS webinars_attended,
    count(*) FILTER (activity_type = 'Content Download') AS content_downloads
FROM stg_lead_activities
GROUP BY ALL
