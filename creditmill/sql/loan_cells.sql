-- One row per loan of the export and column, nulls included.
SELECT column_name, value FROM exported_loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
