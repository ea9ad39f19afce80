WITH charged AS (
    SELECT id, min(month) AS charge_off_month FROM month_ends WHERE bucket = 'charged_off' GROUP BY id
), grid AS (
    SELECT charged.*, owed AS lost, unnest(generate_series(0, 12))::INT AS months_since
    FROM charged JOIN month_ends AS s ON s.id = charged.id AND s.month = charge_off_month - INTERVAL 1 MONTH
    WHERE owed > 0
), standing AS (
    SELECT grid.*, arg_max(if(isfinite(recoveries), recoveries, 0), month) AS regained
    FROM grid JOIN month_ends AS s ON s.id = grid.id AND s.month <= charge_off_month + to_months(months_since)
    WHERE charge_off_month + to_months(months_since) <= (SELECT max(month) FROM month_ends)
    GROUP BY ALL
)
SELECT charge_off_month, months_since, count(*) AS loans, sum(lost) AS exposure, sum(regained) AS recovered,
    recovered / exposure AS recovery_rate
FROM standing
GROUP BY charge_off_month, months_since
