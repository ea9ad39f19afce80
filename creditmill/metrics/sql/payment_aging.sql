WITH aged AS (
    SELECT *, date_diff('month', coalesce(last_pymnt_d_parsed, issue_d_parsed), DATE '2018-12-01') AS elapsed,
        sum(owed) OVER (PARTITION BY delinquency_bucket) AS whole
    FROM book_rows
    WHERE is_open
)
SELECT delinquency_bucket, if(elapsed < 0, 0, elapsed)::INT AS months_unpaid, count(*) AS loans,
    count(*) FILTER (pymnt_plan = 'y') AS on_payment_plan, sum(owed) AS balance,
    if(max(whole) > 0, balance / max(whole), NULL) AS bucket_share
FROM aged
GROUP BY delinquency_bucket, months_unpaid
