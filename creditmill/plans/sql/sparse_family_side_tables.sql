SELECT coalesce(nullif(regexp_extract(column_name, '^(hardship|settlement)_', 1), ''), 'joint') AS family,
    id, column_name, column_value
FROM exported_loans UNPIVOT (column_value FOR column_name IN (COLUMNS('^(hardship|settlement|sec_app)_|_joint$')))
