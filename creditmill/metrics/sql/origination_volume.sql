WITH calendar AS (
    SELECT unnest(generate_series(min(issue_d_parsed), max(issue_d_parsed), INTERVAL 1 MONTH))::DATE AS issue_month
    FROM book_rows
), monthly AS (
    SELECT issue_month, count(id) AS loans, coalesce(sum(asked), 0) AS requested, coalesce(sum(lent), 0) AS funded
    FROM calendar LEFT JOIN book_rows ON issue_d_parsed = issue_month
    GROUP BY issue_month
)
SELECT m.*, sum(m.requested) OVER (ORDER BY m.issue_month) AS cumulative_requested,
    if(y.requested > 0, m.requested / y.requested, NULL) AS year_ago_ratio
FROM monthly AS m LEFT JOIN monthly AS y ON y.issue_month = m.issue_month - INTERVAL 12 MONTH
