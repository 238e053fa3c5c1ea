WITH cases AS (SELECT *, date_trunc('month', received_on)::DATE AS month_start FROM first_rows),
months AS (
    SELECT product, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM cases GROUP BY product
)
SELECT product, month_start, count(row_seq) AS cases, count(*) FILTER (is_serious) AS serious_cases,
    count(row_seq) - lag(count(row_seq)) OVER in_order AS case_change,
    (sum(count(row_seq)) OVER in_order)::BIGINT AS cumulative_cases
FROM months LEFT JOIN cases USING (product, month_start)
GROUP BY product, month_start
WINDOW in_order AS (PARTITION BY product ORDER BY month_start)
