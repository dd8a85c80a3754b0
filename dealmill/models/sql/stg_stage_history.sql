SELECT * REPLACE (if(days_in_stage < 0, 0, days_in_stage) AS days_in_stage)
FROM stage_history
WHERE COLUMNS(['stage_history_id', 'opp_id', 'stage']) IS NOT NULL
