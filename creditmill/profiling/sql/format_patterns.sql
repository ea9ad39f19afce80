SELECT column_name,
    regexp_replace(regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g')
        AS shape,
    count(*) AS row_count, count(DISTINCT value) AS distinct_values, min(value) AS example_value
FROM export_cells
WHERE value IS NOT NULL AND column_name IN ('id', 'issue_d', 'last_pymnt_d', 'earliest_cr_line', 'term',
    'emp_length', 'zip_code', 'int_rate', 'revol_util', 'annual_inc')
GROUP BY ALL
