-- One row per row of the export and column, nulls included.
SELECT column_name, value FROM loan_export UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
