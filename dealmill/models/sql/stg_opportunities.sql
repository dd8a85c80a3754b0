WITH newest AS (
    SELECT DISTINCT ON (opp_id) *
    FROM opportunities AS record
    WHERE opp_id IS NOT NULL AND account_id IS NOT NULL AND created_date <= close_date
    ORDER BY opp_id, created_at DESC NULLS LAST, record
)
SELECT * REPLACE (
    abs(amount) AS amount,
    if(days_in_stage IS NULL, NULL, least(greatest(days_in_stage, 0), 365)) AS days_in_stage
)
FROM newest
