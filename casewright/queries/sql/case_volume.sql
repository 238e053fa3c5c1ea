SELECT product, count(*) AS total_cases, count(*) FILTER (is_serious) AS serious_cases,
    count(*) FILTER (NOT is_serious) AS non_serious_cases
FROM first_rows
GROUP BY product
