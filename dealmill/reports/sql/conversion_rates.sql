SELECT stage, floor(1000 * reached / nullif(entered, 0) + 0.5) / 10 AS conversion_rate
FROM (
    SELECT
        unnest(['Lead → MQL', 'MQL → SQL', 'SQL → Opp', 'Opp → Won']) AS stage,
        unnest([total_leads, mqls, sqls, opportunities]) AS entered,
        unnest([mqls, sqls, opportunities, closed_won]) AS reached
    FROM funnel_summary
)
