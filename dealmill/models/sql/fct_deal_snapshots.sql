WITH firsts AS (
    SELECT *,
        unnest(generate_series(date_trunc('month', created_date), :as_of, INTERVAL 1 MONTH))::DATE AS snapshot_date
    FROM fct_opportunities
)
SELECT DISTINCT ON (snapshot_date, deal.opp_id)
    snapshot_date, deal.opp_id, owner_id, account_segment, amount, stay.stage,
    snapshot_date - entered_at::DATE AS days_in_stage,
    snapshot_date - created_date AS age_days
FROM firsts AS deal
LEFT JOIN stg_stage_history AS stay
    ON stay.opp_id = deal.opp_id AND entered_at < snapshot_date AND stay.stage NOT IN ('Closed Won', 'Closed Lost')
WHERE created_date < snapshot_date AND (is_closed IS NOT TRUE OR close_date >= snapshot_date)
ORDER BY snapshot_date, deal.opp_id, entered_at DESC, stage_history_id DESC, stay.stage
