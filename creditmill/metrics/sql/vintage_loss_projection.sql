WITH dated AS (
    SELECT year(issue_d_parsed)::INT AS vintage_year, term_months, lent, if(is_lost, lent - repaid, 0) AS lost,
        least(greatest(date_diff('month', issue_d_parsed, DATE '2018-12-01') - 5, -1), term_months) AS known_until,
        least(age, known_until) AS lost_at
    FROM book_rows
    WHERE issue_d_parsed IS NOT NULL
), cohorts AS (
    SELECT vintage_year, term_months, known_until, sum(lent) AS lent, sum(lost) AS lost FROM dated GROUP BY ALL
), rates AS (
    SELECT term_months, lost_at, sum(lost) AS loss,
        (SELECT sum(c.lent) FROM cohorts AS c
            WHERE c.term_months IS NOT DISTINCT FROM d.term_months AND c.known_until >= d.lost_at) AS base
    FROM dated AS d
    GROUP BY term_months, lost_at
), completed AS (
    SELECT *, (SELECT coalesce(sum(loss / base), 0) FROM rates AS r
        WHERE r.term_months IS NOT DISTINCT FROM c.term_months AND r.lost_at > c.known_until AND base > 0) AS to_come
    FROM cohorts AS c
)
SELECT vintage_year, term_months, sum(lent) AS funded, sum(lost) AS loss_to_date,
    sum(lost + lent * to_come) AS projected_loss, if(funded > 0, projected_loss / funded, NULL) AS projected_loss_rate
FROM completed
GROUP BY vintage_year, term_months
