SELECT window_id, product, count(row_seq) AS row_count, count(row_seq) FILTER (is_first) AS total_cases,
    count(row_seq) FILTER (is_first AND is_serious) AS serious_cases
FROM (
    SELECT window_id, w.product, row_seq, is_serious,
        row_number() OVER (PARTITION BY window_id, safetyreportid ORDER BY row_seq) = 1 AS is_first
    FROM reporting_windows w
    LEFT JOIN typed_rows r
        ON r.product = w.product AND received_on BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
)
GROUP BY window_id, product
