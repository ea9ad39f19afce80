WITH RECURSIVE cells AS (
    SELECT year(issue_d_parsed)::INT AS vintage_year,
        (date_diff('month', issue_d_parsed, later.month) // 6)::INT AS age_band,
        later.month AS report_month, count(*) AS observations, count(*) FILTER (later.severity >= 2) AS entries
    FROM month_pairs JOIN book_loans USING (id)
    WHERE earlier.stage = 'current' AND issue_d_parsed <= later.month
    GROUP BY ALL
), fit AS (
    SELECT *, observations::DOUBLE AS fitted_entries, 0 AS step FROM cells
    UNION ALL
    SELECT vintage_year, age_band, report_month, observations, entries,
        coalesce(fitted_entries * sum(entries) OVER margin / nullif(sum(fitted_entries) OVER margin, 0), 0), step + 1
    FROM fit
    WHERE step < 60
    WINDOW margin AS
        (PARTITION BY [vintage_year, age_band, year(report_month) * 12 + month(report_month)][step % 3 + 1])
)
SELECT * EXCLUDE (step) FROM fit WHERE step = 60
