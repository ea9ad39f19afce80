WITH failures AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (copies > 1) AS id_unique,
        count(*) FILTER (issue_d IS NULL) AS issue_d_present,
        count(*) FILTER (issue_d IS NOT NULL AND issue_d_parsed IS NULL) AS issue_d_format,
        count(*) FILTER (year(issue_d_parsed) NOT BETWEEN 2007 AND 2018) AS issue_d_range,
        count(*) FILTER (loan_status IS NULL) AS status_present,
        count(*) FILTER (loan_status IS NOT NULL AND delinquency_bucket = 'unknown') AS status_known,
        count(*) FILTER (term IS NOT NULL AND coalesce(term_months, 0) NOT IN (36, 60)) AS term_known,
        count(*) FILTER (NOT regexp_full_match(grade, '[A-G]')) AS grade_known,
        count(*) FILTER (is_income_outlier) AS income_plausible,
        count(*) FILTER (out_prncp < 0) AS balance_not_negative,
        count(*) FILTER (isfinite(gap) AND gap > 0.015) AS payments_add_up
    FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS copies,
            abs(total_pymnt - (total_rec_prncp + total_rec_int + total_rec_late_fee + recoveries)) AS gap
        FROM book_rows
    )
)
SELECT rule_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM failures UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (checked_rows))))
