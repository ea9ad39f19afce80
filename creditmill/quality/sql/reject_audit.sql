SELECT file_name,
    count(*) FILTER (NOT is_header AND NOT is_record) AS blank_lines,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND regexp_full_match(id, '[0-9]+')) AS accepted,
    count(*) FILTER (is_record AND id IS NULL) AS null_id,
    records - accepted - null_id AS non_numeric_id,
    count(*) FILTER (is_record AND len(fields) < len(names)) AS short_records,
    count(*) FILTER (is_record AND len(fields) > len(names)) AS long_records
FROM (
    SELECT *, NOT is_header AND trim(line_text, ' ') <> '' AS is_record, fields[list_position(names, 'id')] AS id
    FROM delivered_lines
)
GROUP BY file_name
