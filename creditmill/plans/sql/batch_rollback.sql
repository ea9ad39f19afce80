WITH remaining AS (
    SELECT * FROM cleaned_versions
    WHERE update_id IS NULL OR _source_file <> 'changes_2019_w21.csv.gz'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT n.id, n.update_id AS withdrawn_update_id, n.loan_status AS withdrawn_status,
    CASE WHEN r.id IS NULL THEN 'removed' WHEN r.update_id IS NULL THEN 'book' ELSE 'earlier_update' END AS outcome,
    r.update_id AS restored_update_id, r.loan_status AS restored_status
FROM newest_versions AS n LEFT JOIN remaining AS r ON r.id = n.id
WHERE n.update_id IS NOT NULL AND n._source_file = 'changes_2019_w21.csv.gz'
