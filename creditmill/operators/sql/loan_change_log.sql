WITH fields AS (
    SELECT id, exported_at, update_id, _batch_id, column_name, value
    FROM (SELECT DISTINCT ON (id, update_id) * FROM cleaned_versions)
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (loan_status, pymnt_plan, issue_d, term, grade, emp_title, zip_code, addr_state))
)
SELECT update_id, column_name, id, _batch_id, lag(value) OVER history AS old_value, value AS new_value
FROM fields
WINDOW history AS (PARTITION BY id, column_name ORDER BY exported_at NULLS FIRST, update_id)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
