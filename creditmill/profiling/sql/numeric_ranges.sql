WITH numbers AS (
    SELECT column_name, value, if(isfinite(value), value, NULL) AS number
    FROM loan_book UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        loan_amnt, funded_amnt, int_rate, installment, annual_inc, dti, out_prncp, total_pymnt,
        total_rec_prncp, total_rec_int, total_rec_late_fee, recoveries, fico_range_low,
        fico_range_high, revol_util))
), ranges AS (
    SELECT column_name, count(numbers.column_name) - count(value) AS null_count,
        count(value) - count(number) AS non_finite_count, count(number) AS finite_count,
        count(*) FILTER (number = 0) AS zero_count, count(*) FILTER (number < 0) AS negative_count,
        min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value,
        list(number ORDER BY number NULLS LAST) AS sorted
    FROM declared_columns LEFT JOIN numbers USING (column_name)
    WHERE column_type = 'DOUBLE'
    GROUP BY column_name
)
SELECT * EXCLUDE (sorted), sorted[(finite_count + 99) // 100] AS p01,
    sorted[(finite_count * 50 + 99) // 100] AS p50, sorted[(finite_count * 99 + 99) // 100] AS p99
FROM ranges
