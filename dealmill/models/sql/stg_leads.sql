SELECT * REPLACE (if(contains(email, '@'), email, NULL) AS email, abs(score) AS score)
FROM leads
WHERE lead_id IS NOT NULL
