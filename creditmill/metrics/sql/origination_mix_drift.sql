WITH counts AS (
    SELECT dimension, year(issue_d_parsed)::INT AS vintage_year, segment, count(*) AS n
    FROM (SELECT * REPLACE (term_months::VARCHAR AS term_months) FROM book_rows)
    UNPIVOT INCLUDE NULLS (segment FOR dimension IN (grade, purpose, addr_state, term_months))
    WHERE issue_d_parsed IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT coalesce(a.dimension, b.dimension) AS dimension,
        coalesce(a.vintage_year, b.vintage_year + 1) AS vintage_year,
        coalesce(a.n, 0) AS n, coalesce(b.n, 0) AS m
    FROM counts AS a FULL JOIN counts AS b
        ON a.dimension = b.dimension AND a.vintage_year = b.vintage_year + 1
        AND a.segment IS NOT DISTINCT FROM b.segment
), shares AS (
    SELECT *, (n + 0.5) / (sum(n) OVER pair + 0.5 * count(*) OVER pair) AS a,
        (m + 0.5) / (sum(m) OVER pair + 0.5 * count(*) OVER pair) AS b
    FROM paired
    WINDOW pair AS (PARTITION BY dimension, vintage_year)
)
SELECT dimension, vintage_year, count(*) AS segments, sum(n)::BIGINT AS loans, sum(m)::BIGINT AS previous_loans,
    sum((a - b) * ln(a / b)) AS stability_index
FROM shares
GROUP BY dimension, vintage_year
HAVING loans > 0 AND previous_loans > 0
