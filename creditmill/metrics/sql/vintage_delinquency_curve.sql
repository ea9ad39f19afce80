WITH cohorts AS (
    SELECT issue_d_parsed AS issue_month,
        date_diff('month', issue_d_parsed, (SELECT max(month) FROM month_ends)) AS observed,
        (SELECT date_diff('month', b.issue_d_parsed, min(month)) FROM month_ends AS s
            WHERE s.id = b.id AND s.month >= b.issue_d_parsed AND s.severity >= 3) AS bad_at
    FROM book_loans AS b
    WHERE issue_d_parsed BETWEEN (SELECT min(month) FROM month_ends) AND (SELECT max(month) FROM month_ends)
)
SELECT issue_month, months_on_book, count(*) AS cohort_loans, count(*) FILTER (bad_at <= months_on_book) AS ever_bad,
    ever_bad / cohort_loans AS ever_bad_rate
FROM (SELECT *, unnest(generate_series(0, observed))::INT AS months_on_book FROM cohorts)
GROUP BY issue_month, months_on_book
