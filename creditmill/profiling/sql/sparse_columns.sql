SELECT column_name,
    CASE WHEN starts_with(column_name, 'hardship_') THEN 'hardship'
        WHEN starts_with(column_name, 'settlement_') THEN 'settlement'
        WHEN starts_with(column_name, 'sec_app_') OR ends_with(column_name, '_joint') THEN 'joint'
        ELSE 'other' END AS family,
    count(*) - count(value) AS null_count, null_count / count(*) AS null_share
FROM export_cells
WHERE column_name NOT IN (SELECT column_name FROM declared_columns)
GROUP BY column_name
HAVING null_count * 10 > count(*) * 9
