-- The rate is found by bisection on its logarithm.
WITH RECURSIVE aged AS (
    SELECT id, lent, s.owed, if(isfinite(s.total_pymnt), s.total_pymnt, 0) AS paid,
        date_diff('month', issue_d_parsed, month) AS months
    FROM month_ends AS s JOIN book_loans USING (id)
    WHERE lent > 0
    QUALIFY bool_or(month = issue_d_parsed) OVER (PARTITION BY id) AND month > issue_d_parsed
), flows AS (
    SELECT id, lent, months,
        greatest(paid - greatest(max(paid) OVER (
            PARTITION BY id ORDER BY months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)
        + if(months = max(months) OVER (PARTITION BY id), greatest(owed, 0), 0) AS flow
    FROM aged
), search AS (
    SELECT id, 0::DOUBLE AS x, 32::DOUBLE AS reach FROM flows GROUP BY id HAVING sum(flow) > 0
    UNION ALL
    SELECT id, x + if(sum(flow * exp(least(-x * months, 600))) > max(lent), reach, -reach) / 2, reach / 2
    FROM search JOIN flows USING (id)
    WHERE reach > 1e-13
    GROUP BY id, x, reach
)
SELECT id, max(months)::INT AS months_observed, sum(flow) AS total_flow, exp(max(x)) AS monthly_factor
FROM search JOIN flows USING (id)
WHERE reach <= 1e-13
GROUP BY id
