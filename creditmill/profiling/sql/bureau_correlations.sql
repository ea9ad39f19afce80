WITH listed AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE loan_export)
), bureau AS (
    SELECT column_name FROM listed
    WHERE place BETWEEN (SELECT place FROM listed WHERE column_name = 'delinq_2yrs')
        AND (SELECT place FROM listed WHERE column_name = 'num_tl_disputed')
), numbers AS (
    SELECT line, column_name, TRY_CAST(regexp_replace(value, '(?i)^[\s\v]+|[df]?[\s\v]*$', '', 'g') AS DOUBLE) AS number
    FROM (SELECT *, row_number() OVER () AS line FROM exported_loans)
        UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (line))))
    WHERE column_name IN (SELECT * FROM bureau) AND isfinite(number)
        AND regexp_full_match(value, '(?i)[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?[\s\v]*')
), measured AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n,
        if(min(a.number) < max(a.number) AND min(b.number) < max(b.number), corr(a.number, b.number), NULL) AS pearson
    FROM numbers AS a JOIN numbers AS b ON a.line = b.line AND a.column_name < b.column_name
    GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n, 0) AS pair_rows, if(abs(pearson) < 1e-9, 0, pearson) AS correlation
FROM bureau AS a (column_a) JOIN bureau AS b (column_b) ON column_a < column_b
LEFT JOIN measured USING (column_a, column_b)
