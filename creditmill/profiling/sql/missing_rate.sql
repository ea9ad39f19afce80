-- The export's columns ranked by their percentage of nulls, rounded half to even in whole numbers.
WITH counts AS (
    SELECT column_name, column_position, count(cell.column_name) AS row_count, row_count - count(value) AS null_count
    FROM export_columns LEFT JOIN export_cells AS cell USING (column_name)
    GROUP BY column_name, column_position
), rounded AS (
    SELECT *,
        10000 * null_count // nullif(row_count, 0) AS whole,
        2 * (10000 * null_count % nullif(row_count, 0)) AS rest,
        (whole + (rest > row_count OR rest = row_count AND whole % 2 = 1)::INT) / 100 AS missing_pct
    FROM counts
), ranked AS (
    SELECT * EXCLUDE (whole, rest), row_number() OVER (ORDER BY missing_pct DESC, column_position)::INT AS missing_rank
    FROM rounded
)
SELECT *,
    CASE WHEN missing_rank <= 30 THEN '1-30' WHEN missing_rank <= 60 THEN '31-60'
        WHEN missing_rank <= 100 THEN '61-100' END AS rank_slice
FROM ranked
