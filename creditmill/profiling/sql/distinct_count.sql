SELECT column_name, count(cell.column_name) AS distinct_count
FROM declared_columns LEFT JOIN (SELECT DISTINCT * FROM export_cells) AS cell USING (column_name)
GROUP BY column_name
