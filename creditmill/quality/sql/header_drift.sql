WITH layouts AS (
    SELECT file_name, string_split(header, ',') AS names,
        lag(string_split(header, ',')) OVER (ORDER BY delivered_at, file_name) AS earlier,
        (SELECT list(column_name) FROM declared_columns) AS declared
    FROM file_headers
)
SELECT file_name, len(names)::INT AS column_count,
    array_to_string(list_sort([n FOR n IN declared IF n NOT IN names]), ',') AS missing_declared,
    if(earlier IS NULL, NULL, array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN earlier])), ','))
        AS added_columns,
    array_to_string(list_sort(list_distinct([n FOR n IN earlier IF n NOT IN names])), ',') AS removed_columns,
    list_filter(names, lambda n, i: n IN earlier AND list_position(names, n) = i)
        <> list_filter(earlier, lambda n, i: n IN names AND list_position(earlier, n) = i) AS reordered
FROM layouts
