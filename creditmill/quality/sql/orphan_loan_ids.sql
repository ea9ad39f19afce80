SELECT source_table, id, count(*) AS records, id IN (SELECT id FROM loan_updates) AS in_updates
FROM (
    SELECT 'loan_snapshots' AS source_table, id, record_id FROM loan_snapshots
    UNION SELECT 'hardship_plans', id, hardship_id FROM hardship_plans
    UNION SELECT 'settlements', id, settlement_id FROM settlements
)
WHERE id NOT IN (SELECT id FROM loan_book)
GROUP BY source_table, id
