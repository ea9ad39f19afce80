WITH observed AS (
    SELECT grade, bucket, count(*) AS observations, avg(EXISTS (
        SELECT 1 FROM month_ends AS f
        WHERE f.id = s.id AND f.bucket = 'charged_off' AND date_diff('month', s.month, f.month) BETWEEN 1 AND 12
    )::INT) AS charge_off_chance
    FROM month_ends AS s JOIN book_loans USING (id)
    WHERE s.is_open AND s.month + INTERVAL 12 MONTH <= (SELECT max(month) FROM month_ends)
    GROUP BY grade, bucket
), losses AS (
    SELECT grade, 1 - if(sum(lent - repaid) > 0, sum(regained) / sum(lent - repaid), NULL) AS loss_share
    FROM book_loans
    WHERE is_lost
    GROUP BY grade
), standing AS (
    SELECT grade, delinquency_bucket, sum(owed) AS open_balance FROM book_loans WHERE is_open GROUP BY ALL
)
SELECT s.*, coalesce(observations, 0) AS observations, charge_off_chance, loss_share,
    open_balance * charge_off_chance * loss_share AS expected_loss
FROM standing AS s
LEFT JOIN observed AS o ON o.grade IS NOT DISTINCT FROM s.grade AND o.bucket = s.delinquency_bucket
LEFT JOIN losses AS l ON l.grade IS NOT DISTINCT FROM s.grade
