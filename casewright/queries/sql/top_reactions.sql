SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, reaction NULLS LAST)::INTEGER AS ord,
    reaction, count(*) AS row_count
FROM typed_rows
WHERE reaction IS NOT NULL
GROUP BY product, reaction
QUALIFY ord <= 10
