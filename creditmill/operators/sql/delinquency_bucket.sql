SELECT id, loan_status, delinquency_bucket FROM book_rows
