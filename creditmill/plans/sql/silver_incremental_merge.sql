WITH loans AS (
    SELECT b.issue_year AS was, n.issue_year AS now, n.update_id,
        b.delinquency_bucket <> n.delinquency_bucket AS changed
    FROM newest_versions AS n LEFT JOIN book_loans AS b USING (id)
)
SELECT issue_year, count(*) FILTER (was = issue_year) AS rows_before,
    count(*) FILTER (was IS NULL) AS inserted,
    count(*) FILTER (was = now AND update_id IS NOT NULL) AS updated,
    count(*) FILTER (was <> issue_year) AS moved_in,
    count(*) FILTER (now <> issue_year) AS moved_out,
    count(*) FILTER (now = issue_year AND changed) AS bucket_changed,
    count(*) FILTER (now = issue_year) AS rows_after
FROM (SELECT *, unnest(list_distinct([was, now])) AS issue_year FROM loans)
GROUP BY issue_year
