WITH calendar AS (
    SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS report_month
    FROM month_ends
), sides AS (
    SELECT coalesce(b.month, a.month + INTERVAL 1 MONTH)::DATE AS report_month, a.owed AS was, b.owed AS now, b.stage
    FROM month_ends AS a FULL JOIN month_ends AS b ON b.id = a.id AND b.month = a.month + INTERVAL 1 MONTH
)
SELECT report_month, coalesce(sum(was), 0) AS opening_balance,
    coalesce(sum(now) FILTER (was IS NULL), 0) AS entered,
    coalesce(sum(was) FILTER (now IS NULL), 0) AS dropped,
    coalesce(sum(was - now) FILTER (stage = 'charged_off'), 0) AS charged_off,
    coalesce(sum(was - now) FILTER (stage = 'paid_off'), 0) AS paid_off,
    coalesce(sum(was - now) FILTER (stage NOT IN ('charged_off', 'paid_off')), 0) AS paid_down,
    coalesce(sum(now), 0) AS closing_balance
FROM calendar LEFT JOIN sides USING (report_month)
GROUP BY report_month
