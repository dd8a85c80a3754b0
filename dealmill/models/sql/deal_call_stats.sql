SELECT
    opp_id,
    count(*) AS total_calls,
    count(*) FILTER (held) AS completed_calls,
    ifnull(sum(duration_minutes) FILTER (held), 0)::BIGINT AS total_call_minutes,
    avg(talk_ratio_rep) FILTER (held) AS avg_talk_ratio,
    avg(question_count) FILTER (held) AS avg_questions_per_call,
    count(*) FILTER (next_steps_mentioned) AS calls_with_next_steps,
    min(call_date) AS first_call_date,
    max(call_date) AS last_call_date
FROM (SELECT *, disposition = 'Completed' AS held FROM stg_calls)
GROUP BY ALL
