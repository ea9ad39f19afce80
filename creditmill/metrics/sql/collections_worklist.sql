SELECT zip_code,
    (row_number() OVER (PARTITION BY zip_code ORDER BY severity DESC, owed DESC, id))::INT AS queue_position,
    id, bucket AS delinquency_bucket, owed AS balance, overdue_months
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS overdue_months FROM month_ends WHERE is_overdue)
WHERE month = (SELECT max(month) FROM month_ends)
    AND id NOT IN (SELECT id FROM hardship_plans WHERE hardship_status = 'ACTIVE')
QUALIFY queue_position <= 20
