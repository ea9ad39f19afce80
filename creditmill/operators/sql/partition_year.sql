SELECT id, issue_d, issue_year FROM book_rows
