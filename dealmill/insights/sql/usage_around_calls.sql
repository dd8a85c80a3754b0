WITH paired AS (
    SELECT call_id, opp_id, call_date, call_type, deal.account_id, event_timestamp::DATE - call_date::DATE AS days
    FROM stg_calls
    LEFT JOIN stg_opportunities AS deal USING (opp_id)
    LEFT JOIN stg_product_events AS used ON used.account_id = deal.account_id
)
SELECT
    call_id, opp_id, call_date, call_type, account_id,
    count(*) FILTER (days BETWEEN -14 AND -1) AS events_before,
    count(*) FILTER (days BETWEEN 1 AND 14) AS events_after,
    if(call_date::DATE + 14 < :as_of::DATE, (events_after - events_before) / nullif(events_before, 0), NULL)
        AS usage_lift_pct
FROM paired
GROUP BY call_id, opp_id, call_date, call_type, account_id
