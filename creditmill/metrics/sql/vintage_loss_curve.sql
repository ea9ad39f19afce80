WITH pooled AS (
    SELECT *, year(issue_d_parsed)::INT AS vintage_year,
        max(age) OVER (PARTITION BY year(issue_d_parsed), term_months) AS oldest
    FROM book_rows
    WHERE issue_d_parsed IS NOT NULL
)
SELECT vintage_year, term_months, months_on_book, sum(lent) AS funded,
    sum(if(is_lost AND age <= months_on_book, lent - repaid, 0)) AS gross_loss,
    gross_loss - sum(if(is_lost AND age <= months_on_book, regained, 0)) AS net_loss,
    if(funded > 0, net_loss / funded, NULL) AS net_loss_rate
FROM (SELECT *, unnest(generate_series(0, oldest))::INT AS months_on_book FROM pooled)
GROUP BY vintage_year, term_months, months_on_book
