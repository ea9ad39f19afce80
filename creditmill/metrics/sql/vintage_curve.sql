WITH grid AS (
    SELECT issue_d_parsed, unnest(generate_series(0, max(age)))::INT AS months_on_book FROM book_rows GROUP BY 1
)
SELECT issue_d_parsed AS issue_month, months_on_book, count(*) AS cohort_loans,
    count(*) FILTER (is_lost AND age = months_on_book) AS charge_offs,
    count(*) FILTER (is_lost AND age <= months_on_book) AS cumulative_charge_offs,
    cumulative_charge_offs / cohort_loans AS cumulative_rate
FROM grid JOIN book_rows USING (issue_d_parsed)
GROUP BY issue_d_parsed, months_on_book
