SELECT *
FROM lead_activities
WHERE activity_id IS NOT NULL AND lead_id IS NOT NULL AND activity_date <= :as_of
