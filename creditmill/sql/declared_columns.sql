-- The declared columns, which are those of the book without its lineage.
SELECT column_name, column_type FROM (DESCRIBE loan_book) WHERE NOT starts_with(column_name, '_')
