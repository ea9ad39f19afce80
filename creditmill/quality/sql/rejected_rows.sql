SELECT id, loan_amnt, issue_d, loan_status, grade, (list_count([*COLUMNS(*)]) - 1)::INT AS filled_columns
FROM loan_export
WHERE NOT regexp_full_match(id, '[0-9]+')
