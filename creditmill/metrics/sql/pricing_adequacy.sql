SELECT sub_grade, term_months, count(*) AS loans, avg(int_rate) FILTER (isfinite(int_rate)) AS mean_rate,
    sum(lent) AS funded,
    sum(if(isfinite(total_rec_int), total_rec_int, 0) + if(isfinite(total_rec_late_fee), total_rec_late_fee, 0))
        AS income,
    sum(if(is_lost, lent - repaid - regained, 0)) AS net_loss,
    if(funded > 0, (income - net_loss) / funded, NULL) AS margin,
    if(net_loss > 0, income / net_loss, NULL) AS loss_cover
FROM book_rows
WHERE loan_status_normalized IN ('Fully Paid', 'Charged Off')
GROUP BY sub_grade, term_months
