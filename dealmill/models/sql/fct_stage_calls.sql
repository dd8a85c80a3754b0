WITH stays AS (
    SELECT DISTINCT opp_id, stage, entered_at, exited_at FROM stg_stage_history
)
SELECT
    call_id, call.opp_id, owner_id, call_date, disposition, stage, entered_at, exited_at,
    count(stage) OVER (PARTITION BY call_id) AS covering_stays,
    call_date::DATE - entered_at::DATE AS days_into_stage,
    if(stage IS NULL, NULL, row_number() OVER (PARTITION BY stay ORDER BY call_date, call_id)) AS call_number
FROM stg_calls AS call
LEFT JOIN stays AS stay
    ON stay.opp_id = call.opp_id AND entered_at <= call_date AND call_date < ifnull(exited_at, 'infinity')
