SELECT column_name, column_position, replace(column_type, 'VARCHAR', 'string') AS data_type,
    (count(*) OVER ())::INT AS column_count, (SELECT count(*) FROM loan_export) AS row_count
FROM export_columns
