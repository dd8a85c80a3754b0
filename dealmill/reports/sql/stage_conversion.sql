SELECT
    visit.stage,
    count(*) AS total_deals,
    count(*) FILTER (is_won) AS eventually_won,
    eventually_won / total_deals AS pct_eventually_won
FROM (SELECT DISTINCT opp_id, stage FROM stg_stage_history WHERE stage NOT IN ('Closed Won', 'Closed Lost')) AS visit
JOIN stg_opportunities USING (opp_id)
GROUP BY visit.stage
ORDER BY list_position(['Prospecting', 'Discovery', 'Qualification', 'Proposal', 'Negotiation'], visit.stage), 1
