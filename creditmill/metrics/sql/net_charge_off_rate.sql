WITH known AS (SELECT * FROM month_ends WHERE stage <> 'unknown')
SELECT later.month AS report_month, sum(if(earlier.is_open, earlier.owed, 0)) AS opening_balance,
    sum(if(earlier.is_open AND later.stage = 'charged_off', earlier.owed, 0)) AS charged_off,
    sum(if(later.stage = 'charged_off' AND isfinite(later.recoveries), coalesce(later.recoveries - paid.recoveries, 0), 0))
        AS recovered,
    if(opening_balance > 0, 12 * charged_off / opening_balance, NULL) AS gross_rate,
    if(opening_balance > 0, 12 * (charged_off - recovered) / opening_balance, NULL) AS net_rate
FROM known AS later
ASOF JOIN known AS earlier ON later.id = earlier.id AND later.month > earlier.month
ASOF LEFT JOIN (SELECT * FROM known WHERE isfinite(recoveries)) AS paid ON later.id = paid.id AND later.month > paid.month
GROUP BY report_month
