-- The export's columns in table order.
SELECT column_name, column_type, row_number() OVER ()::INT AS column_position FROM (DESCRIBE loan_export)
