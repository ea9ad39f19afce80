-- The star schema's rows without its keys.
SELECT id, issue_d_parsed, loan_status_normalized, delinquency_bucket, loan_amnt, funded_amnt, out_prncp,
    total_rec_prncp, recoveries, grade, sub_grade, term_months, purpose, addr_state, zip_code, emp_title,
    emp_length_years, home_ownership, verification_status
FROM newest_versions
