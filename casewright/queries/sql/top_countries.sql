SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, country NULLS LAST)::INTEGER AS ord,
    country, count(*) AS cases
FROM first_rows
WHERE country IS NOT NULL
GROUP BY product, country
QUALIFY ord <= 5
