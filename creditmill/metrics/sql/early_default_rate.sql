WITH judged AS (
    SELECT *, last_pymnt_d IS NULL OR coalesce(last_pymnt_d_parsed >= issue_d_parsed, false) AS is_dated
    FROM book_rows
    WHERE issue_d_parsed IS NOT NULL
)
SELECT year(issue_d_parsed)::INT AS vintage_year, verification_status, count(*) AS loans,
    count(*) FILTER (is_lost AND is_dated AND age < 6) AS early_defaults,
    count(*) FILTER (is_lost AND last_pymnt_d IS NULL) AS never_paid,
    count(*) FILTER (is_lost AND NOT is_dated) AS undated_charge_offs,
    sum(if(is_lost AND is_dated AND age < 6, lent - repaid, 0)) AS early_loss,
    early_defaults / loans AS early_default_rate
FROM judged
GROUP BY vintage_year, verification_status
