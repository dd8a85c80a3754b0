WITH last_seen AS (
    SELECT product_user_id, max(event_timestamp) > :as_of - INTERVAL 90 DAYS AS used
    FROM stg_product_events
    GROUP BY ALL
)
SELECT
    account_id,
    count(*) AS seats,
    count(*) FILTER (is_active) AS flagged_active,
    count(*) FILTER (used) AS recently_used,
    count(*) FILTER (is_active AND used IS NOT TRUE) AS active_but_idle,
    recently_used / seats AS used_share
FROM stg_product_users
LEFT JOIN last_seen USING (product_user_id)
GROUP BY account_id
