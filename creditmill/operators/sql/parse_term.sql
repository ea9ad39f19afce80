SELECT id, term, term_months FROM book_rows
