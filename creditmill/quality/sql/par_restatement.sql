WITH reported AS (
    SELECT id, date_trunc('month', snapshot_date)::DATE AS month, if(isfinite(out_prncp), out_prncp, 0) AS owed,
        CASE regexp_replace(loan_status, '^Does not meet the credit policy\. Status:(Fully Paid|Charged Off)$', '\1')
            WHEN 'Current' THEN 'current' WHEN 'In Grace Period' THEN 'current'
            WHEN 'Late (16-30 days)' THEN 'late_early' WHEN 'Late (31-120 days)' THEN 'late_late'
            WHEN 'Default' THEN 'default' WHEN 'Charged Off' THEN 'charged_off' WHEN 'Fully Paid' THEN 'paid_off'
            ELSE 'unknown' END AS stage
    FROM loan_snapshots
    WHERE make_timestamp(epoch_us(_ingested_at))::DATE <= last_day(snapshot_date) + 10
    QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY record_id DESC) = 1
)
SELECT month AS report_month, count(*) AS loans, count(*) FILTER (r.stage IS NULL) AS late_loans,
    count(*) FILTER (r.stage <> f.stage OR r.owed <> f.owed) AS corrected_loans,
    sum(if(r.stage IN ('current', 'late_early', 'late_late', 'default'), r.owed, 0)) AS reported_open_balance,
    sum(if(f.is_open, f.owed, 0)) AS final_open_balance,
    if(reported_open_balance > 0,
        sum(if(r.stage IN ('late_late', 'default'), r.owed, 0)) / reported_open_balance, NULL) AS reported_par31,
    if(final_open_balance > 0,
        sum(if(f.stage IN ('late_late', 'default'), f.owed, 0)) / final_open_balance, NULL) AS final_par31
FROM month_ends AS f LEFT JOIN reported AS r USING (id, month)
GROUP BY month
