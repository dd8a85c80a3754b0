WITH moves AS (
    SELECT
        opp_id, entered_at, first(stage ORDER BY stage_history_id DESC, stage) AS stage,
        entered_at + INTERVAL 30 DAYS AS alert_at, bool_or(stage IN ('Closed Won', 'Closed Lost')) AS closes
    FROM stg_stage_history
    WHERE entered_at <= :as_of
    GROUP BY opp_id, entered_at
)
SELECT * EXCLUDE (closes)
FROM moves AS move
WHERE NOT closes AND alert_at < :as_of AND NOT EXISTS (
    FROM moves AS later
    WHERE later.opp_id = move.opp_id AND later.entered_at > move.entered_at AND later.entered_at <= move.alert_at
)
