WITH placed AS (
    SELECT call_id, opp_id, call_date, call_type, account_id FROM stg_calls LEFT JOIN stg_opportunities USING (opp_id)
)
SELECT
    placed.*, event_timestamp AS last_used_at, event_id AS last_event_id, feature AS last_feature,
    call_date::DATE - event_timestamp::DATE AS idle_days
FROM placed
LEFT JOIN stg_product_events AS used ON used.account_id = placed.account_id AND event_timestamp <= call_date
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY event_timestamp DESC, event_id DESC) = 1
