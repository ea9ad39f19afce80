-- Every row of the book, cleaned, with the flags, finite amounts and age that the metrics use.
SELECT
    * EXCLUDE (update_id, exported_at),
    coalesce(loan_status IN ('Current', 'In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)', 'Default'), false)
        AS is_open,
    delinquency_bucket IN ('late_late', 'default') AS is_late_31,
    delinquency_bucket = 'charged_off' AS is_lost,
    if(isfinite(loan_amnt), loan_amnt, 0) AS asked,
    if(isfinite(funded_amnt), funded_amnt, 0) AS lent,
    if(isfinite(out_prncp), out_prncp, 0) AS owed,
    if(isfinite(total_rec_prncp), total_rec_prncp, 0) AS repaid,
    if(isfinite(recoveries), recoveries, 0) AS regained,
    greatest(coalesce(date_diff('month', issue_d_parsed, last_pymnt_d_parsed), 0), 0) AS age
FROM cleaned_versions
WHERE update_id IS NULL
