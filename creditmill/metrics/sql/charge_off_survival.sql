WITH ages AS (
    SELECT grade, age::INT AS months_on_book,
        (sum(count(*)) OVER (PARTITION BY grade ORDER BY age DESC))::BIGINT AS at_risk,
        count(*) FILTER (is_lost) AS charge_offs, count(*) FILTER (NOT is_lost) AS censored
    FROM book_rows
    WHERE issue_d_parsed IS NOT NULL AND delinquency_bucket <> 'unknown'
    GROUP BY grade, age
)
SELECT *, charge_offs / at_risk AS hazard,
    product(1 - charge_offs / at_risk) OVER (PARTITION BY grade ORDER BY months_on_book) AS survival
FROM ages
