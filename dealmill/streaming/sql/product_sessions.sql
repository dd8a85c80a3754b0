WITH counted AS (
    SELECT DISTINCT event_id, product_user_id, feature, event_timestamp
    FROM product_events
    WHERE product_user_id IS NOT NULL AND event_timestamp < :as_of
), judged AS (
    SELECT *, max(event_timestamp) OVER so_far > event_timestamp + INTERVAL 30 DAYS AS is_late
    FROM counted
    WINDOW so_far AS (ORDER BY event_id ROWS UNBOUNDED PRECEDING)
), marked AS (
    SELECT *, is_late OR event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTES AS is_new
    FROM judged
    WINDOW in_order AS (PARTITION BY product_user_id, is_late ORDER BY event_timestamp, event_id)
), numbered AS (
    SELECT *, sum(if(is_new, 1, 0)) OVER so_far AS session
    FROM marked
    WINDOW so_far AS (PARTITION BY product_user_id, is_late ORDER BY event_timestamp, event_id ROWS UNBOUNDED PRECEDING)
)
SELECT
    min(event_id) AS first_event_id, product_user_id, is_late,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS events, count(DISTINCT feature) AS features
FROM numbered
GROUP BY product_user_id, is_late, session
