WITH areas AS (
    SELECT zip_code, month AS report_month, count(*) AS open_loans, sum(owed) AS open_balance,
        sum(if(severity >= 3, owed, 0)) AS balance_31
    FROM month_ends
    WHERE is_open
    GROUP BY ALL
)
SELECT *, if(open_balance > 0, balance_31 / open_balance, NULL) AS par31,
    if(sum(open_balance) OVER q > 0, sum(balance_31) OVER q / sum(open_balance) OVER q, NULL) AS par31_3m,
    if(sum(open_balance) OVER m > 0, open_balance / sum(open_balance) OVER m, NULL) AS portfolio_share
FROM areas
WINDOW q AS (PARTITION BY zip_code ORDER BY report_month RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND CURRENT ROW),
    m AS (PARTITION BY report_month)
