-- All rows of the book and of the updates with the derived columns of silver. The book's have no update_id.
SELECT
    *,
    if(length(issue_d) >= 4, right(issue_d, 4), 'unknown') AS issue_year,
    CASE WHEN regexp_full_match(issue_d, '[A-Za-z]{3}-[0-9]{4}') AND right(issue_d, 4) <> '0000'
        THEN try_strptime(issue_d, '%b-%Y')::DATE END AS issue_d_parsed,
    CASE WHEN regexp_full_match(last_pymnt_d, '[A-Za-z]{3}-[0-9]{4}') AND right(last_pymnt_d, 4) <> '0000'
        THEN try_strptime(last_pymnt_d, '%b-%Y')::DATE END AS last_pymnt_d_parsed,
    CASE WHEN regexp_full_match(earliest_cr_line, '[A-Za-z]{3}-[0-9]{4}') AND right(earliest_cr_line, 4) <> '0000'
        THEN try_strptime(earliest_cr_line, '%b-%Y')::DATE END AS earliest_cr_line_parsed,
    TRY_CAST(regexp_extract(term, '[0-9]+') AS INT) AS term_months,
    if(emp_length = '< 1 year', 0, TRY_CAST(regexp_extract(emp_length, '[0-9]+') AS INT)) AS emp_length_years,
    regexp_replace(loan_status, '^Does not meet the credit policy\. Status:(Fully Paid|Charged Off)$', '\1')
        AS loan_status_normalized,
    CASE WHEN loan_status_normalized IN ('Current', 'Fully Paid', 'In Grace Period') THEN 'current'
        WHEN loan_status_normalized = 'Late (16-30 days)' THEN 'late_early'
        WHEN loan_status_normalized = 'Late (31-120 days)' THEN 'late_late'
        WHEN loan_status_normalized = 'Default' THEN 'default'
        WHEN loan_status_normalized = 'Charged Off' THEN 'charged_off'
        ELSE 'unknown' END AS delinquency_bucket,
    annual_inc > 10000000 OR isnan(annual_inc) AS is_income_outlier,
    if(is_income_outlier, NULL, annual_inc) AS annual_inc_clean
FROM (SELECT * FROM loan_book UNION ALL BY NAME SELECT * FROM loan_updates)
