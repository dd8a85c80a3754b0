SELECT converted_opp_id AS opp_id, min(lead_id) AS attributed_lead_id, min(source) AS attributed_lead_source
FROM stg_leads
GROUP BY ALL
HAVING opp_id IS NOT NULL
