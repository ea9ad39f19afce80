SELECT coalesce(b.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN if(b.is_open, 'not_in_snapshot', NULL)
        WHEN b.id IS NULL THEN if(s.is_open, 'not_in_book', NULL)
        WHEN b.loan_status_normalized IS DISTINCT FROM s.loan_status_normalized THEN 'status'
        WHEN abs(b.owed - s.owed) > 0.005 THEN 'balance' END AS finding,
    b.loan_status_normalized AS book_status, s.loan_status_normalized AS snapshot_status,
    b.owed AS book_balance, s.owed AS snapshot_balance
FROM book_loans AS b
FULL JOIN (SELECT * FROM month_ends QUALIFY month = max(month) OVER ()) AS s ON s.id = b.id
WHERE finding IS NOT NULL
