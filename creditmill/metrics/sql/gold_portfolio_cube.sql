SELECT grouping(issue_year, grade, purpose, addr_state)::INT AS rollup_level, issue_year, grade, purpose, addr_state,
    count(*) AS loans, count(*) FILTER (is_lost) AS charged_off_loans, sum(lent) AS funded,
    sum(if(is_open, owed, 0)) AS open_balance,
    if(open_balance > 0, sum(if(is_late_31, owed, 0)) / open_balance, NULL) AS par31
FROM book_rows
GROUP BY CUBE (issue_year, grade, purpose, addr_state)
HAVING count(*) > 0
