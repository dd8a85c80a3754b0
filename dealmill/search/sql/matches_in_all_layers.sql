-- By brute force: every search is tried on every value.
WITH found AS (
    SELECT search_text, input_type, value_text, value_text = search_value AS is_exact
    FROM classify_searches
    JOIN (SELECT DISTINCT value_text FROM searched_cells)
        ON if(input_type = 'name', value_text LIKE '%' || search_value || '%', value_text = search_value)
)
SELECT *, (row_number() OVER best_first)::INT AS match_rank
FROM found
JOIN searched_cells USING (value_text)
WINDOW best_first AS (PARTITION BY search_text, table_name, column_name ORDER BY is_exact DESC, record_id, usage_month)
