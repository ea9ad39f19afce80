-- The export's rows that are loans, as raw text.
SELECT * FROM loan_export WHERE regexp_full_match(id, '[0-9]+')
