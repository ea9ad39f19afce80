WITH moves AS (
    SELECT later.month AS report_month, earlier.bucket AS from_bucket, later.bucket AS to_bucket,
        count(*) AS loans, sum(earlier.owed) AS balance
    FROM month_pairs
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER origin AS loan_rate,
    if(sum(balance) OVER origin > 0, balance / sum(balance) OVER origin, NULL) AS balance_rate
FROM moves
WINDOW origin AS (PARTITION BY report_month, from_bucket)
