SELECT grouping(grade) = 1 AS is_total, issue_year, grade, count(*) AS loans,
    count(*) FILTER (regained > 0) AS loans_with_recovery, coalesce(sum(lent - repaid), 0) AS exposure,
    coalesce(sum(regained), 0) AS recovered, if(exposure > 0, recovered / exposure, NULL) AS recovery_rate
FROM book_rows
WHERE is_lost
GROUP BY GROUPING SETS ((issue_year, grade), ())
