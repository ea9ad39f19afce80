SELECT issue_year, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    null_count / row_count AS null_share
FROM (SELECT if(regexp_matches(issue_d, '[0-9]{4}$'), right(issue_d, 4), 'unknown') AS issue_year, *
    FROM exported_loans)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (issue_year))))
GROUP BY issue_year, column_name
