WITH exposed AS (
    SELECT later.month AS report_month, term_months, earlier.owed AS balance,
        later.stage = 'paid_off' AND date_diff('month', issue_d_parsed, later.month) < term_months AS prepaid
    FROM month_pairs JOIN book_loans USING (id)
    WHERE earlier.is_open AND issue_d_parsed IS NOT NULL AND term_months IS NOT NULL
)
SELECT report_month, term_months, count(*) AS exposed_loans, count(*) FILTER (prepaid) AS prepaid_loans,
    sum(balance) AS exposed_balance, sum(if(prepaid, balance, 0)) AS prepaid_balance,
    if(exposed_balance > 0, prepaid_balance / exposed_balance, NULL) AS monthly_rate,
    1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM exposed
GROUP BY report_month, term_months
