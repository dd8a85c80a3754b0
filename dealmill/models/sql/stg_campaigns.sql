SELECT * REPLACE (abs(cost) AS cost)
FROM campaigns
WHERE campaign_id IS NOT NULL
