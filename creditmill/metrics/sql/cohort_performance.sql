SELECT issue_d_parsed AS issue_month, count(*) AS loans, sum(lent) AS funded, sum(repaid) AS principal_received,
    sum(if(isfinite(total_rec_int), total_rec_int, 0)) AS interest_received,
    sum(if(isfinite(total_rec_late_fee), total_rec_late_fee, 0)) AS late_fees_received,
    sum(regained) AS recovered, sum(owed) AS outstanding, avg(is_lost::INT) AS charge_off_rate,
    if(funded > 0, sum(if(isfinite(total_pymnt), total_pymnt, 0)) / funded, NULL) AS cash_multiple
FROM book_rows
GROUP BY issue_d_parsed
