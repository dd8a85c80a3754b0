SELECT layer, table_name, column_name, position, role, value_text, count(*) AS row_count
FROM searched_cells
GROUP BY ALL
