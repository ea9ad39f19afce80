WITH banded AS (
    SELECT *,
        CASE WHEN fico_range_low BETWEEN 0 AND 1000 THEN (floor(fico_range_low / 20) * 20)::INT::VARCHAR END
            AS fico_band,
        CASE WHEN dti BETWEEN 0 AND 1000 THEN (floor(dti / 10) * 10)::INT::VARCHAR END AS dti_band,
        if(is_lost, lent - repaid, 0) AS lost
    FROM book_rows
)
SELECT dimension, segment, count(*) AS loans, sum(if(is_open, owed, 0)) AS open_balance,
    if(open_balance > 0, sum(if(is_late_31, owed, 0)) / open_balance, NULL) AS par31,
    avg(is_lost::INT) AS charge_off_rate,
    if(sum(lost) > 0, sum(if(is_lost, regained, 0)) / sum(lost), NULL) AS recovery_rate
FROM banded UNPIVOT INCLUDE NULLS (segment FOR dimension IN (grade, sub_grade, addr_state, fico_band, dti_band))
GROUP BY dimension, segment
