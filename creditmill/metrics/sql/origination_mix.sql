WITH segments AS (
    SELECT issue_d_parsed AS issue_month, dimension, segment, count(*) AS loans, sum(asked) AS requested,
        sum(sum(asked)) OVER (PARTITION BY issue_d_parsed, dimension) AS whole
    FROM book_rows UNPIVOT INCLUDE NULLS (segment FOR dimension IN (grade, purpose, addr_state))
    WHERE issue_d_parsed IS NOT NULL
    GROUP BY issue_d_parsed, dimension, segment
)
SELECT * EXCLUDE (whole), if(whole > 0, requested / whole, NULL) AS amount_share FROM segments
