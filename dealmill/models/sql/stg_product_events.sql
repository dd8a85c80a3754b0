SELECT *
FROM product_events
WHERE event_id IS NOT NULL AND product_user_id IS NOT NULL AND event_timestamp <= :as_of
