SELECT product,
    row_number() OVER (PARTITION BY product ORDER BY count(row_seq) DESC, age_group NULLS LAST)::INTEGER AS ord,
    age_group, count(row_seq) AS cases
FROM (SELECT DISTINCT product, unnest(['0-17', '18-64', '65+']) AS age_group FROM icsr_rows)
FULL JOIN first_rows USING (product, age_group)
GROUP BY product, age_group
