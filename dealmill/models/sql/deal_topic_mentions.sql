SELECT opp_id, sum(COLUMNS('^(.*_mentions)$'))::BIGINT AS '\1'
FROM stg_calls
JOIN (SELECT * EXCLUDE (total_mentions) FROM call_topic_summary) USING (call_id)
GROUP BY opp_id
