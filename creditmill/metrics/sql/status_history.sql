WITH marked AS (
    SELECT *, row_number() OVER loan = 1
        OR loan_status_normalized IS DISTINCT FROM lag(loan_status_normalized) OVER loan AS starts
    FROM month_ends
    WINDOW loan AS (PARTITION BY id ORDER BY month)
), periods AS (
    SELECT *, max(month) FILTER (starts) OVER (PARTITION BY id ORDER BY month) AS valid_from FROM marked
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
    loan_status_normalized, valid_to IS NULL AS is_latest, count(*)::INT AS months_seen
FROM periods
GROUP BY id, valid_from, loan_status_normalized
