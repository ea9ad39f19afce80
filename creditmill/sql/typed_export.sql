-- All rows of the export with the declared columns typed, and their issue year.
SELECT
    id, term, grade, sub_grade, emp_title, emp_length, home_ownership, verification_status,
    application_type, purpose, title, zip_code, addr_state, issue_d, last_pymnt_d, earliest_cr_line,
    loan_status, pymnt_plan,
    if(length(issue_d) >= 4, right(issue_d, 4), 'unknown') AS issue_year,
    CASE WHEN regexp_full_match(COLUMNS('^raw_(.*)'),
            '(?i)[\s\v]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|nan|infinity)[\s\v]*')
        THEN TRY_CAST(regexp_replace(COLUMNS('^raw_(.*)'), '(?i)^[\s\v]+|[df]?[\s\v]*$', '', 'g') AS DOUBLE) END AS '\1'
FROM (
    SELECT *, COLUMNS([
        'loan_amnt', 'funded_amnt', 'int_rate', 'installment', 'annual_inc', 'dti', 'out_prncp',
        'total_pymnt', 'total_rec_prncp', 'total_rec_int', 'total_rec_late_fee', 'recoveries',
        'fico_range_low', 'fico_range_high', 'revol_util'
    ]) AS 'raw_\0'
    FROM (SELECT nullif(COLUMNS(*), '') FROM loan_export)
)
