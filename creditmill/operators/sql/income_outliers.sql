SELECT id, annual_inc, is_income_outlier, annual_inc_clean FROM book_rows
