SELECT
    call_id,
    count(DISTINCT topic) AS unique_topics,
    count(DISTINCT kind) AS unique_categories,
    sum(times)::BIGINT AS total_mentions,
    sum(if(kind = 'Competitor', times, 0))::BIGINT AS competitor_mentions,
    sum(if(kind IN ('Pricing', 'Discount', 'Budget'), times, 0))::BIGINT AS pricing_mentions,
    sum(if(kind = 'Risk', times, 0))::BIGINT AS risk_mentions,
    sum(if(kind = 'Buying Signal', times, 0))::BIGINT AS buying_signal_mentions,
    sum(if(kind = 'Objection', times, 0))::BIGINT AS objection_mentions,
    sum(if(kind = 'Security', times, 0))::BIGINT AS security_mentions,
    sum(if(kind = 'Technical', times, 0))::BIGINT AS technical_mentions
FROM (
    SELECT call_id, tracker_name AS topic, tracker_category AS kind, ifnull(mention_count, 0) AS times
    FROM stg_call_trackers
)
GROUP BY ALL
