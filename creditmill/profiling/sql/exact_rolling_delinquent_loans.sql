-- The counts that approx_rolling_delinquent_loans estimates.
SELECT m.addr_state, m.report_month, count(DISTINCT id) AS loans,
    count(DISTINCT id) FILTER (loan_status IN ('Late (16-30 days)', 'Late (31-120 days)', 'Default')) AS overdue
FROM (SELECT DISTINCT addr_state, date_trunc('month', snapshot_date)::DATE AS report_month FROM loan_snapshots) AS m
JOIN loan_snapshots AS s ON s.addr_state IS NOT DISTINCT FROM m.addr_state
    AND date_diff('month', s.snapshot_date, m.report_month) BETWEEN 0 AND 11
GROUP BY ALL
