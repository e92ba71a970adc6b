SELECT 'youngest' AS read_name,
       row_number() OVER (ORDER BY birth_date DESC NULLS LAST, roster_row_id) AS position, *
FROM legislators
QUALIFY position <= 1000
UNION ALL
SELECT 'by_name', row_number() OVER (ORDER BY name NULLS FIRST, roster_row_id), * FROM legislators
UNION ALL
SELECT 'unordered', NULL, * FROM legislators
