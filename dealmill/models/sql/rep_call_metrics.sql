SELECT
    owner_id,
    count(*) AS total_calls,
    count(*) FILTER (held) AS completed_calls,
    avg(duration_minutes) FILTER (held) AS avg_call_duration,
    avg(talk_ratio_rep) FILTER (held) AS avg_talk_ratio,
    avg(question_count) FILTER (held) AS avg_questions_per_call
FROM (SELECT *, disposition = 'Completed' AS held FROM stg_calls)
GROUP BY ALL
