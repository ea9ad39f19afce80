WITH payments AS (
    SELECT later.month AS report_month, earlier.bucket AS delinquency_bucket, installment,
        greatest(later.total_pymnt - earlier.total_pymnt, 0) AS payment
    FROM month_pairs JOIN book_loans USING (id)
    WHERE earlier.is_open AND isfinite(installment) AND installment > 0
        AND isfinite(earlier.total_pymnt) AND isfinite(later.total_pymnt)
)
SELECT report_month, delinquency_bucket, count(*) AS loans, count(*) FILTER (payment > 0) AS paying_loans,
    sum(installment) AS due, sum(least(payment, installment)) AS collected, sum(payment) AS received,
    collected / due AS efficiency
FROM payments
GROUP BY report_month, delinquency_bucket
