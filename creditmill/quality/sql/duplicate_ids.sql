WITH repeated AS (
    SELECT * FROM exported_loans QUALIFY count(*) OVER (PARTITION BY id) > 1
), differing AS (
    SELECT id, column_name
    FROM repeated UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id, column_name
    HAVING count(DISTINCT [value]) > 1
)
SELECT id, count(*) AS row_count, count(DISTINCT repeated) AS versions,
    (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '') FROM differing WHERE id = repeated.id)
        AS differing_columns
FROM repeated
GROUP BY id
