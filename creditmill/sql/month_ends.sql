-- The snapshot that stands for each loan and month, cleaned.
SELECT
    *,
    date_trunc('month', snapshot_date)::DATE AS month,
    regexp_replace(loan_status, '^Does not meet the credit policy\. Status:(Fully Paid|Charged Off)$', '\1')
        AS loan_status_normalized,
    CASE WHEN loan_status_normalized IN ('Current', 'Fully Paid', 'In Grace Period') THEN 'current'
        WHEN loan_status_normalized = 'Late (16-30 days)' THEN 'late_early'
        WHEN loan_status_normalized = 'Late (31-120 days)' THEN 'late_late'
        WHEN loan_status_normalized = 'Default' THEN 'default'
        WHEN loan_status_normalized = 'Charged Off' THEN 'charged_off'
        ELSE 'unknown' END AS bucket,
    if(loan_status_normalized = 'Fully Paid', 'paid_off', bucket) AS stage,
    list_position(['current', 'late_early', 'late_late', 'default', 'charged_off'], bucket) AS severity,
    stage IN ('current', 'late_early', 'late_late', 'default') AS is_open,
    stage IN ('late_early', 'late_late', 'default') AS is_overdue,
    if(isfinite(out_prncp), out_prncp, 0) AS owed
FROM (SELECT * FROM loan_snapshots
    QUALIFY row_number() OVER (PARTITION BY id, date_trunc('month', snapshot_date) ORDER BY record_id DESC) = 1)
