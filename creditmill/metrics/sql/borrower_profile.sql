SELECT emp_length_years, home_ownership, count(*) AS loans, count(*) FILTER (is_income_outlier) AS income_outliers,
    avg(annual_inc_clean) FILTER (isfinite(annual_inc_clean)) AS mean_income,
    median(annual_inc_clean) FILTER (isfinite(annual_inc_clean)) AS median_income,
    avg(date_diff('month', earliest_cr_line_parsed, issue_d_parsed)) FILTER (earliest_cr_line_parsed <= issue_d_parsed)
        AS mean_history_months,
    avg(is_lost::INT) AS charge_off_rate
FROM book_rows
GROUP BY ALL
