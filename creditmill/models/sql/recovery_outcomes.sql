-- The rows of recovery_model without their estimate.
SELECT id, if(is_lost, if(right(id, 1) IN ('0', '5'), 'test', 'train'), 'score') AS data_role,
    lent - repaid AS exposure, if(is_lost, least(greatest(regained / exposure, 0), 1), NULL) AS recovered_share
FROM book_loans
WHERE delinquency_bucket NOT IN ('current', 'unknown') AND exposure > 0
