-- The rows of borrower_clusters without their segment.
SELECT id,
    coalesce(fico_range_low BETWEEN 300 AND 850 AND dti BETWEEN 0 AND 100 AND revol_util BETWEEN 0 AND 200
        AND annual_inc BETWEEN 1 AND 10000000 AND loan_amnt BETWEEN 1 AND 10000000, false) AS usable
FROM book_loans
