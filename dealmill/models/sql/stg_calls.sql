SELECT * REPLACE (
    abs(duration_minutes) AS duration_minutes,
    abs(longest_monologue_sec) AS longest_monologue_sec,
    if(talk_ratio_rep IS NULL, NULL, least(greatest(talk_ratio_rep, 0), 1)) AS talk_ratio_rep
)
FROM calls
WHERE call_id IS NOT NULL AND call_date <= :as_of
