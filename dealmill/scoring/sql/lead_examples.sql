SELECT
    lead_id,
    if(age > 4, 'train', if(age > 1, 'test', 'score')) AS split,
    if(age > 1, converted_opp_id IS NOT NULL, NULL) AS label,
    count(*) FILTER (activity_date < created_at + INTERVAL 14 DAYS) AS early_touches
FROM (SELECT *, date_diff('quarter', created_at, :as_of) AS age FROM stg_leads)
LEFT JOIN stg_lead_activities USING (lead_id)
GROUP BY ALL
