SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS FIRST))::INT AS value_rank,
    value AS column_value, count(*) AS row_count
FROM loan_cells
WHERE column_name IN ('issue_d', 'last_pymnt_d', 'earliest_cr_line', 'zip_code', 'emp_title', 'title')
GROUP BY column_name, value
QUALIFY value_rank <= 10
