SELECT column_name, count(cell.column_name) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (contains(value, '%')) AS symbol_count
FROM declared_columns LEFT JOIN loan_cells AS cell USING (column_name)
WHERE column_name IN ('int_rate', 'revol_util')
GROUP BY column_name
