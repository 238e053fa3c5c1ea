SELECT format, file_id, product,
    first_value(file_id) OVER (PARTITION BY format, product, content ORDER BY arrived_at, file_id) AS original_file_id,
    count(*) OVER (PARTITION BY format, product, content) AS copies
FROM (SELECT 'xlsx' AS format, * FROM workbook_files UNION ALL SELECT 'csv', * FROM csv_files)
QUALIFY file_id <> original_file_id
