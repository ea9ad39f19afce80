WITH seen AS (
    SELECT id, count(*) AS months, min(month) FILTER (is_overdue) AS first_overdue_month,
        min(month) FILTER (stage IN ('paid_off', 'charged_off')) AS first_closed_month,
        min(month) FILTER (isfinite(recoveries) AND recoveries > 0) AS first_recovery_month
    FROM month_ends
    GROUP BY id
), cured AS (
    SELECT id, min(month) AS first_cure_month
    FROM month_ends JOIN seen USING (id)
    WHERE stage = 'current' AND month > first_overdue_month
    GROUP BY id
), arranged AS (
    SELECT id, count(DISTINCT hardship_id) AS n_plans, count(DISTINCT settlement_id) AS n_agreements,
        min(began) FILTER (hardship_id IS NOT NULL) AS first_plan_month,
        min(began) FILTER (settlement_id IS NOT NULL) AS first_agreement_month
    FROM (
        SELECT *, coalesce(hardship_start_date, settlement_date) AS written,
            CASE WHEN regexp_full_match(written, '[A-Za-z]{3}-[0-9]{4}') AND right(written, 4) <> '0000'
                THEN try_strptime(written, '%b-%Y')::DATE END AS began
        FROM (SELECT * FROM hardship_plans UNION ALL BY NAME SELECT * FROM settlements)
    )
    GROUP BY id
)
SELECT id, issue_d_parsed AS issue_month, loan_status_normalized, funded_amnt, total_pymnt, recoveries,
    coalesce(months, 0) AS months_seen, first_overdue_month, first_cure_month, first_closed_month,
    first_recovery_month, coalesce(n_plans, 0) AS plans, coalesce(n_agreements, 0) AS agreements, first_plan_month,
    first_agreement_month
FROM book_loans LEFT JOIN seen USING (id) LEFT JOIN cured USING (id) LEFT JOIN arranged USING (id)
