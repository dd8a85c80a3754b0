SELECT stage, count(*) AS deal_count, sum(amount)::BIGINT AS total_amount
FROM fct_opportunities
WHERE NOT is_closed
GROUP BY stage
ORDER BY list_position(['Prospecting', 'Discovery', 'Qualification', 'Proposal', 'Negotiation'], stage), 1 NULLS FIRST
