SELECT b.month AS report_month, count(*) AS loans, count(*) FILTER (b.stage = 'unknown') AS unknown_status,
    count(*) FILTER (date_diff('month', a.month, b.month) > 1) AS after_gap,
    count(*) FILTER (a.stage IN ('paid_off', 'charged_off') AND b.is_open) AS reopened,
    count(*) FILTER (date_diff('month', a.month, b.month) = 1 AND a.stage = 'current' AND b.severity >= 4)
        AS skipped_buckets,
    count(*) FILTER (isfinite(a.total_pymnt - b.total_pymnt) AND a.total_pymnt - b.total_pymnt > 0.005)
        AS payments_fell,
    count(*) FILTER (isfinite(b.out_prncp - a.out_prncp) AND b.out_prncp - a.out_prncp > 0.005) AS balance_rose
FROM month_ends AS b ASOF LEFT JOIN month_ends AS a ON a.id = b.id AND a.month < b.month
GROUP BY b.month
