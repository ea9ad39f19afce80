WITH closed AS (
    SELECT * EXCLUDE (id), ends_with(loan_status, 'Charged Off') AS is_lost
    FROM exported_loans
    WHERE regexp_full_match(loan_status, '(Does not meet the credit policy\. Status:)?(Fully Paid|Charged Off)')
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, '(?i)[\s\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?[\s\v]*')
        THEN TRY_CAST(regexp_replace(value, '(?i)^[\s\v]+|[df]?[\s\v]*$', '', 'g') AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(value, '[A-Za-z]{3}-[0-9]{4}') AND right(value, 4) <> '0000'
            THEN date_diff('month', DATE '1970-01-01', try_strptime(value, '%b-%Y')::DATE) END AS months,
        if(isfinite(number), floor(sign(number) * ln(1 + abs(number)) * 256), months) AS step
    FROM closed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_lost))))
), binned AS (
    SELECT column_name, is_lost, CASE
        WHEN value IS NULL THEN 'null'
        WHEN step IS NOT NULL THEN 'number ' || (rank() OVER (PARTITION BY column_name ORDER BY step NULLS LAST) - 1)
            * 10 // count(step) OVER (PARTITION BY column_name)
        WHEN count(*) OVER (PARTITION BY column_name, value) >= 50 THEN 'text ' || value
        ELSE 'rare' END AS bin
    FROM parsed
), shares AS (
    SELECT column_name, count(*) FILTER (is_lost) + 0.5e0 AS lost, count(*) FILTER (NOT is_lost) + 0.5e0 AS repaid,
        lost / sum(lost) OVER (PARTITION BY column_name) AS a, repaid / sum(repaid) OVER (PARTITION BY column_name) AS b
    FROM binned
    GROUP BY column_name, bin
)
SELECT column_name, count(*) AS bins, sum((a - b) * ln(a / b)) AS information_value
FROM shares
GROUP BY column_name
