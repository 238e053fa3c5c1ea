SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, outcome NULLS LAST)::INTEGER AS ord,
    outcome, count(*) AS row_count
FROM typed_rows
WHERE outcome IS NOT NULL
GROUP BY product, outcome
