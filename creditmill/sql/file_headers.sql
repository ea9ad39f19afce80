-- The first line of each delivered file.
SELECT file_name, line_no AS header_no, line_text AS header, delivered_at
FROM export_lines
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
