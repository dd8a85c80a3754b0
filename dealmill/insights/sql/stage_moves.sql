WITH steps AS (
    SELECT
        account_segment,
        stay.stage,
        ifnull(
            lead(stay.stage) OVER (PARTITION BY opp_id ORDER BY entered_at, stage_history_id, stay.stage),
            CASE WHEN is_won THEN 'Closed Won' WHEN deal.stage = 'Closed Lost' THEN 'Closed Lost' END
        ) AS next_stage
    FROM stg_stage_history AS stay
    JOIN fct_opportunities AS deal USING (opp_id)
    WHERE stay.stage IN ('Prospecting', 'Discovery', 'Qualification', 'Proposal', 'Negotiation') AND entered_at NOTNULL
)
SELECT *, count(*) AS moves
FROM steps
WHERE next_stage <> stage
GROUP BY ALL
