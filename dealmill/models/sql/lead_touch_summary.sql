SELECT *
FROM lead_engagement
LEFT JOIN first_touch_attribution USING (lead_id)
