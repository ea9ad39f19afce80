SELECT column_name, value AS column_value, count(*) AS row_count,
    row_count / (SELECT count(*) FROM exported_loans) AS row_share,
    row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value NULLS FIRST) AS value_rank
FROM loan_cells
WHERE column_name IN ('loan_status', 'term', 'emp_length', 'grade', 'sub_grade', 'home_ownership',
    'verification_status', 'application_type', 'purpose', 'pymnt_plan', 'addr_state')
GROUP BY column_name, value
