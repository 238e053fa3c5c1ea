SELECT country, received_year, count(*) AS total_cases, count(*) FILTER (is_serious) AS serious_cases,
    count(*) FILTER (NOT is_serious) AS non_serious_cases
FROM (
    SELECT *, year(received_on)::INTEGER AS received_year FROM typed_rows
    QUALIFY row_number() OVER (PARTITION BY country, year(received_on), safetyreportid ORDER BY row_seq) = 1
)
GROUP BY country, received_year
