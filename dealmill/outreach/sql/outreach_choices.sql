-- Everything about each search's email but its wording.
SELECT
    search_text, input_type,
    if(confidence IS NULL, 'no_match', ifnull(status, 'no_context')) AS status,
    account_id, account_name, confidence, opening_rule, opening_facts, reason_rule
FROM classify_searches
LEFT JOIN (FROM resolve_accounts WHERE candidate_rank = 1) USING (search_text)
LEFT JOIN draft_choices USING (account_id)
