WITH deals AS (
    SELECT account_id, count(*) AS entries, first(opp_id ORDER BY is_closed, close_date DESC, opp_id) AS head
    FROM fct_opportunities GROUP BY account_id
), held_calls AS (
    SELECT account_id, count(*) AS entries, first(call_id ORDER BY call_date DESC, call_id) AS head
    FROM fct_calls GROUP BY account_id
), converted AS (
    SELECT converted_account_id AS account_id, count(*) AS entries,
        first(lead_id ORDER BY lead_score DESC, lead_id) AS head
    FROM fct_funnel GROUP BY converted_account_id
), latest AS (
    SELECT DISTINCT ON (account_id) * FROM fct_product_usage ORDER BY account_id, usage_month DESC
)
SELECT
    best.* EXCLUDE (candidate_rank),
    known.account_id IS NOT NULL AS has_summary, segment, arr,
    ifnull(deals.entries, 0) AS deal_count,
    ifnull(held_calls.entries, 0) AS call_count,
    ifnull(converted.entries, 0) AS lead_count,
    deals.head AS top_opp_id, held_calls.head AS latest_call_id, converted.head AS top_lead_id,
    usage_month, engagement_tier
FROM resolve_accounts AS best
LEFT JOIN dim_accounts AS known USING (account_id)
LEFT JOIN deals USING (account_id)
LEFT JOIN held_calls USING (account_id)
LEFT JOIN converted USING (account_id)
LEFT JOIN latest USING (account_id)
WHERE candidate_rank = 1
