WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(settlement_date, '[A-Za-z]{3}-[0-9]{4}')
        AND right(settlement_date, 4) <> '0000'
        THEN try_strptime(settlement_date, '%b-%Y')::DATE END AS agreed_in
    FROM settlements
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY agreed_in DESC NULLS LAST, settlement_id DESC) = 1
)
SELECT grade, settlement_id IS NOT NULL AS has_settlement, settlement_status, count(*) AS loans,
    sum(lent - repaid) AS exposure, sum(if(isfinite(settlement_amount), settlement_amount, 0)) AS agreed,
    sum(regained) AS recovered, if(exposure > 0, recovered / exposure, NULL) AS recovery_rate
FROM book_loans LEFT JOIN dated USING (id)
WHERE is_lost
GROUP BY grade, has_settlement, settlement_status
