WITH converted AS (
    SELECT column_name,
        CASE WHEN column_type = 'DOUBLE' THEN 'double' WHEN column_name IN ('term', 'emp_length') THEN 'int'
            WHEN column_name IN ('issue_d', 'last_pymnt_d', 'earliest_cr_line') THEN 'date' END AS target_type
    FROM declared_columns
    WHERE target_type IS NOT NULL
), given AS (
    SELECT column_name, target_type, value, CASE target_type
        WHEN 'double' THEN NOT regexp_full_match(
            value, '(?i)[\s\v]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?[df]?|nan|infinity)[\s\v]*')
        WHEN 'date' THEN value LIKE '%0000' OR strlen(value) <> 8
            OR NOT regexp_full_match(value, '(?i)(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}')
        ELSE TRY_CAST(regexp_extract(value, '[0-9]+') AS INT) IS NULL END AS lost
    FROM converted LEFT JOIN (SELECT * FROM loan_cells WHERE value <> '') USING (column_name)
)
SELECT column_name, target_type, count(value) AS given_count, count(value) FILTER (lost) AS lost_count,
    count(DISTINCT value) FILTER (lost) AS lost_distinct, min(value) FILTER (lost) AS lost_example,
    lost_count / nullif(given_count, 0) AS lost_share
FROM given
GROUP BY column_name, target_type
