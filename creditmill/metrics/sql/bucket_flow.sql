WITH buckets AS (
    SELECT delinquency_bucket, severity, count(id) AS loans, coalesce(sum(owed), 0) AS balance
    FROM (VALUES ('current', 1), ('late_early', 2), ('late_late', 3), ('default', 4), ('charged_off', 5),
        ('unknown', NULL)) AS ladder (delinquency_bucket, severity)
    LEFT JOIN book_rows USING (delinquency_bucket)
    GROUP BY ALL
)
SELECT b.*, if(milder.loans > 0, b.loans / milder.loans, NULL) AS loan_ratio,
    if(milder.balance > 0, b.balance / milder.balance, NULL) AS balance_ratio
FROM buckets AS b LEFT JOIN buckets AS milder ON milder.severity = b.severity - 1
