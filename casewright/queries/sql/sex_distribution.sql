SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, sex NULLS LAST)::INTEGER AS ord,
    sex, count(*) AS cases
FROM first_rows
GROUP BY product, sex
