SELECT
    if(table_name LIKE 'stg%', 'staging', 'marts') AS layer, table_name, column_name, position,
    if(column_name SIMILAR TO '.*_(id|clicks)', 'bigint', 'string') AS data_type, role,
    ifnull(sum(row_count), 0)::BIGINT AS filled_rows, count(value_text) AS distinct_values,
    ifnull(max(row_count), 0) AS largest_tie
FROM searched_columns
LEFT JOIN search_index USING (table_name, column_name, position, role)
GROUP BY table_name, column_name, position, role
