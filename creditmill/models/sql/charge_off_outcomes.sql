-- The rows of charge_off_model without their estimate.
WITH outcomes AS (
    SELECT id,
        CASE regexp_replace(loan_status, '^Does not meet the credit policy\. Status:', '')
            WHEN 'Charged Off' THEN true WHEN 'Fully Paid' THEN false END AS charged_off
    FROM exported_loans
)
SELECT id, if(charged_off IS NULL, 'score', if(right(id, 1) IN ('0', '5'), 'test', 'train')) AS data_role, charged_off
FROM outcomes
