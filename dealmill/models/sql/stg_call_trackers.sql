SELECT * REPLACE (abs(mention_count) AS mention_count)
FROM call_trackers
WHERE COLUMNS(['tracker_id', 'call_id', 'tracker_name']) IS NOT NULL
