-- Each case's first row in sheet order.
SELECT *, count(*) OVER (PARTITION BY product, safetyreportid) AS row_count
FROM typed_rows
QUALIFY row_number() OVER (PARTITION BY product, safetyreportid ORDER BY row_seq) = 1
