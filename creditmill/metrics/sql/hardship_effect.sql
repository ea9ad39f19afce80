WITH first_plans AS (
    SELECT id, hardship_type, try_strptime(hardship_start_date, '%b-%Y')::DATE AS start_month
    FROM hardship_plans
    WHERE regexp_full_match(hardship_start_date, '[A-Za-z]{3}-[0-9]{4}') AND right(hardship_start_date, 4) <> '0000'
        AND start_month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY start_month, hardship_id) = 1
), overdue AS (
    SELECT month, bucket, hardship_type, start_month, EXISTS (
        FROM month_ends AS b
        WHERE b.id = a.id AND b.stage = 'charged_off' AND b.month BETWEEN a.month AND a.month + INTERVAL 6 MONTH
    ) AS is_lost
    FROM month_ends AS a LEFT JOIN first_plans USING (id)
    WHERE is_overdue AND month + INTERVAL 6 MONTH <= (SELECT max(month) FROM month_ends)
), peers AS (
    SELECT month, bucket, avg(is_lost::INT) AS rate
    FROM overdue
    WHERE start_month IS NULL OR start_month > month
    GROUP BY month, bucket
)
SELECT hardship_type, bucket AS delinquency_bucket, count(*) AS plans, avg(is_lost::INT) AS charge_off_rate,
    avg(rate) AS peer_rate, charge_off_rate - peer_rate AS difference
FROM overdue JOIN peers USING (month, bucket)
WHERE start_month = month
GROUP BY hardship_type, bucket
