WITH overdue AS (
    SELECT *, lag(month) OVER (PARTITION BY id ORDER BY month) IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts
    FROM month_ends
    WHERE is_overdue
), episodes AS (
    SELECT id, episode_no, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS month_count,
        arg_max(bucket, severity) AS worst_bucket, first(out_prncp ORDER BY month) AS starting_balance
    FROM (SELECT *, (count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY month))::INT AS episode_no FROM overdue)
    GROUP BY id, episode_no
)
SELECT e.*, if(s.stage = 'current', 'cured', coalesce(s.stage, 'unobserved')) AS outcome
FROM episodes AS e LEFT JOIN month_ends AS s ON s.id = e.id AND s.month = e.last_month + INTERVAL 1 MONTH
