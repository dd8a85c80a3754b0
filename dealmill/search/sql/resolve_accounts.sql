WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY search_text ORDER BY table_name, position, match_rank) AS place
    FROM scores_in_all_layers
    WHERE match_rank <= 10
    QUALIFY layer = min(layer) OVER (PARTITION BY search_text)
), best AS (
    SELECT *, min(place) OVER (PARTITION BY search_text, account_id, account_name) AS earliest
    FROM ordered
    QUALIFY row_number() OVER (PARTITION BY search_text, account_id, account_name ORDER BY confidence DESC, place) = 1
)
SELECT
    search_text,
    (row_number() OVER (PARTITION BY search_text ORDER BY confidence DESC, earliest))::INT AS candidate_rank,
    account_id, account_name, confidence, reason, layer, table_name, column_name, matched_value, matched_record
FROM best
