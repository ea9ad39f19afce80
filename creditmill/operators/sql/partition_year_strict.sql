SELECT id, issue_d, if(regexp_matches(issue_d, '[0-9]{4}$'), right(issue_d, 4), 'unknown') AS issue_year
FROM loan_book
