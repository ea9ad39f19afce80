SELECT id, emp_length, emp_length_years FROM book_rows
