SELECT grouping(grade) = 1 AS is_total, grade, count(*) AS open_loans, coalesce(sum(owed), 0) AS open_balance,
    coalesce(sum(owed) FILTER (delinquency_bucket <> 'current'), 0) AS balance_16,
    coalesce(sum(owed) FILTER (is_late_31), 0) AS balance_31,
    if(open_balance > 0, balance_16 / open_balance, NULL) AS par16,
    if(open_balance > 0, balance_31 / open_balance, NULL) AS par31
FROM book_rows
WHERE is_open
GROUP BY ROLLUP (grade)
