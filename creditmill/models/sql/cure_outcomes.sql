-- The rows of cure_model without their estimate.
SELECT a.id, a.month AS report_month,
    CASE WHEN b.severity IS NULL THEN 'score'
        WHEN a.month + INTERVAL 3 MONTH >= (SELECT max(month) FROM month_ends) THEN 'test'
        ELSE 'train' END AS data_role,
    b.severity = 1 AS cured
FROM month_ends AS a LEFT JOIN month_ends AS b ON b.id = a.id AND b.month = a.month + INTERVAL 1 MONTH
WHERE a.is_overdue
