WITH fits(input_type, role, points) AS (
    VALUES ('email', 'email', 60), ('id', 'accountId', 60), ('id', 'id', 35),
        ('name', 'accountName', 55), ('name', 'personName', 25), ('name', 'opportunityName', 25)
)
SELECT
    layer, position, search_text, table_name, column_name, match_rank,
    linked_id AS account_id,
    if(known.account_id IS NULL, stated_name, known.name) AS account_name,
    if(is_exact, 20, 10) + ifnull(points, 0) + if(table_name = 'dim_accounts', 10, 0) AS confidence,
    concat_ws(' ', if(is_exact, 'Exact', 'Partial'), role, 'match') AS reason,
    matched_value,
    ifnull(matched_record, '') AS matched_record
FROM matches_in_all_layers
LEFT JOIN fits USING (input_type, role)
LEFT JOIN stg_accounts AS known ON known.account_id = linked_id
WHERE linked_id IS NOT NULL OR stated_name IS NOT NULL
