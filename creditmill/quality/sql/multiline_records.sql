WITH body AS (
    SELECT *, coalesce(sum(length(line_text) - length(replace(line_text, '"', ''))) OVER (
        PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM delivered_lines
    WHERE NOT is_header
), records AS (
    SELECT file_name, first_line_no, names, count(*) AS line_count, list_transform(
        regexp_extract_all(',' || string_agg(line_text, chr(10) ORDER BY line_no), ',((?:[^,"]|"[^"]*"?)*)', 1),
        lambda f: nullif(if(f LIKE '"%',
            replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
            f), '')
    ) AS parts
    FROM (SELECT *, max(line_no) FILTER (starts) OVER (PARTITION BY file_name ORDER BY line_no) AS first_line_no
        FROM body)
    GROUP BY file_name, first_line_no, names
)
SELECT file_name, first_line_no, line_count,
    parts[list_position(names, 'id')] AS id, parts[list_position(names, 'loan_desc')] AS loan_desc,
    parts[list_position(names, 'issue_d')] AS issue_d, parts[list_position(names, 'loan_status')] AS loan_status
FROM records
WHERE line_count > 1
