WITH balances AS (
    SELECT dimension, segment, sum(owed) AS balance, balance / sum(balance) OVER (PARTITION BY dimension) AS share
    FROM book_rows UNPIVOT INCLUDE NULLS (segment FOR dimension IN (grade, purpose, addr_state, zip_code))
    WHERE is_open AND owed > 0
    GROUP BY dimension, segment
)
SELECT dimension, count(*) AS segments, sum(balance) AS open_balance,
    first(segment ORDER BY balance DESC, segment DESC NULLS LAST) AS largest_segment, max(share) AS largest_share,
    sum(share * share) AS herfindahl_index, 1 / herfindahl_index AS effective_segments
FROM balances
GROUP BY dimension
