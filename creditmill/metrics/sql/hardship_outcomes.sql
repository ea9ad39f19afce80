WITH plans AS (
    SELECT DISTINCT hardship_id, id, hardship_reason,
        CASE WHEN regexp_full_match(hardship_start_date, '[A-Za-z]{3}-[0-9]{4}')
            AND right(hardship_start_date, 4) <> '0000'
        THEN try_strptime(hardship_start_date, '%b-%Y')::DATE END AS start_month
    FROM hardship_plans
)
SELECT plans.*,
    first(bucket ORDER BY month DESC) FILTER (month <= start_month) AS bucket_at_start,
    first(out_prncp ORDER BY month DESC) FILTER (month <= start_month) AS balance_at_start,
    first(bucket ORDER BY month DESC) FILTER (
        start_month + INTERVAL 6 MONTH BETWEEN month AND (SELECT max(month) FROM month_ends)) AS bucket_after_6m,
    (min(date_diff('month', start_month, month)) FILTER (month >= start_month AND bucket = 'charged_off'))::INT
        AS months_to_charge_off
FROM plans LEFT JOIN month_ends USING (id)
GROUP BY hardship_id, id, hardship_reason, start_month
