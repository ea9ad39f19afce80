-- Every delivered line split into fields, beside the names in its file's header.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1),
        lambda f: nullif(if(f LIKE '"%',
            replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
            f), '')
    ) AS fields
    FROM export_lines
)
SELECT *, first(fields) OVER file AS names, row_number() OVER file = 1 AS is_header
FROM split
WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
