SELECT
    if(is_won, 'Won', 'Lost') AS outcome,
    avg(total_calls) AS avg_calls,
    avg(total_call_minutes) AS avg_total_minutes,
    avg(avg_talk_ratio) AS avg_rep_talk_ratio,
    avg(avg_questions_per_call) AS avg_questions,
    avg(calls_with_next_steps) AS avg_next_steps_calls,
    avg(COLUMNS('^((competitor|pricing|risk)_mentions)$')) AS 'avg_\1'
FROM fct_opportunities
WHERE is_closed
GROUP BY outcome
