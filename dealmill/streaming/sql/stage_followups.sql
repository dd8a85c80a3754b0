WITH entries AS (
    SELECT DISTINCT opp_id, stage, entered_at, entered_at + INTERVAL 7 DAYS AS deadline
    FROM stg_stage_history
    WHERE entered_at <= :as_of AND stage NOT IN ('Closed Won', 'Closed Lost')
), completed AS (
    FROM stg_calls WHERE disposition = 'Completed'
)
SELECT entry.opp_id, stage, entered_at, call_id, call_date, if(call_id IS NULL, 'missed', 'called') AS status
FROM entries AS entry
LEFT JOIN completed AS call ON call.opp_id = entry.opp_id AND call_date BETWEEN entered_at AND deadline
WHERE call_id IS NOT NULL OR deadline < :as_of
