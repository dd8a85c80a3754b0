SELECT
    opp_id,
    count(*) AS stakeholder_count,
    count(*) FILTER (role = 'Champion') AS champion_count,
    count(*) FILTER (role = 'Economic Buyer') AS economic_buyer_count,
    count(*) FILTER (role = 'Technical Evaluator') AS technical_evaluator_count,
    count(*) FILTER (role = 'Executive Sponsor') AS executive_sponsor_count,
    count(*) FILTER (role = 'Blocker') AS blocker_count,
    count(*) FILTER (is_primary) AS primary_contact_count
FROM stg_contact_roles
GROUP BY ALL
