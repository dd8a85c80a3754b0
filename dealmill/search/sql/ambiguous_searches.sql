WITH ties AS (
    SELECT search_text, confidence, count(DISTINCT account_id) AS tied_accounts
    FROM scores_in_all_layers
    SEMI JOIN (FROM resolve_accounts WHERE candidate_rank = 1) USING (search_text, layer, confidence)
    GROUP BY search_text, confidence
    HAVING tied_accounts > 1
), leaders AS (
    SELECT
        search_text, confidence,
        list(account_id ORDER BY candidate_rank)[1] AS first_account_id,
        list(account_name ORDER BY candidate_rank)[1] AS first_account_name,
        list(account_id ORDER BY candidate_rank)[2] AS second_account_id,
        list(account_name ORDER BY candidate_rank)[2] AS second_account_name
    FROM resolve_accounts
    WHERE account_id IS NOT NULL
    GROUP BY search_text, confidence
)
SELECT * FROM ties LEFT JOIN leaders USING (search_text, confidence)
