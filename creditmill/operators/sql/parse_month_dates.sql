SELECT id, issue_d, last_pymnt_d, earliest_cr_line, issue_d_parsed, last_pymnt_d_parsed, earliest_cr_line_parsed
FROM book_rows
