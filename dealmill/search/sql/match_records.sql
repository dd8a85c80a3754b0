SELECT search_text, table_name, column_name, match_rank, role, record_id, usage_month, matched_value, is_exact
FROM matches_in_all_layers
WHERE layer = 'marts' AND match_rank <= 10
