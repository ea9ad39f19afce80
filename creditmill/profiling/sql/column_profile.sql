WITH counts AS (
    SELECT column_name, value, count(*) AS n FROM export_cells WHERE column_name = 'id' GROUP BY ALL
    UNION ALL
    SELECT column_name, value, count(*) FROM loan_cells WHERE column_name <> 'id' GROUP BY ALL
)
SELECT column_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(n) AS distinct_count,
    coalesce(sum(n) FILTER (NOT regexp_full_match(value, '[0-9]+')), 0)::BIGINT AS non_digit_count,
    coalesce(sum(n) FILTER (contains(value, '%')), 0)::BIGINT AS percent_count,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM declared_columns LEFT JOIN counts USING (column_name)
GROUP BY column_name
