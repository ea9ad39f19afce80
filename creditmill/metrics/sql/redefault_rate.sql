WITH cured AS (
    SELECT id, earlier.bucket AS cured_from, later.month AS cure_month, unnest([3, 6, 12]) AS horizon_months
    FROM month_pairs
    WHERE earlier.is_overdue AND later.stage = 'current'
), followed AS (
    SELECT cured_from, horizon_months, EXISTS (
        FROM month_ends AS s
        WHERE s.id = cured.id AND s.severity > 1
            AND s.month BETWEEN cure_month AND cure_month + to_months(horizon_months)
    ) AS relapsed
    FROM cured
    WHERE cure_month + to_months(horizon_months) <= (SELECT max(month) FROM month_ends)
)
SELECT cured_from, horizon_months, count(*) AS cures, count(*) FILTER (relapsed) AS redefaults,
    redefaults / cures AS redefault_rate
FROM followed
GROUP BY cured_from, horizon_months
