-- Each loan of the book once.
SELECT DISTINCT ON (id) * FROM book_rows
