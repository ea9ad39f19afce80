WITH RECURSIVE schedule AS (
    SELECT 0 AS months_ahead, int_rate, installment, 0::DOUBLE AS interest, 0::DOUBLE AS principal, out_prncp AS balance
    FROM loan_book
    WHERE loan_status IN ('Current', 'In Grace Period') AND int_rate BETWEEN 0 AND 100
        AND isfinite(out_prncp) AND out_prncp > 0 AND isfinite(installment) AND installment > 0
    UNION ALL
    SELECT months_ahead + 1, int_rate, installment, balance * int_rate / 1200 AS due,
        least(greatest(installment - due, 0), balance) AS paid, balance - paid
    FROM schedule
    WHERE months_ahead < 60
)
SELECT months_ahead::INT AS months_ahead, coalesce(sum(interest), 0) AS interest_due,
    coalesce(sum(principal), 0) AS principal_due, coalesce(sum(balance), 0) AS closing_balance
FROM generate_series(1, 60) AS months (months_ahead) LEFT JOIN schedule USING (months_ahead)
GROUP BY ALL
