SELECT window_id, product, reaction,
    count(*) FILTER (received_on >= start_date) AS interval_rows,
    count(*) FILTER (received_on >= start_date AND is_serious) AS interval_serious,
    count(*) AS cumulative_rows,
    count(*) FILTER (is_serious) AS cumulative_serious
FROM reporting_windows JOIN typed_rows USING (product)
WHERE reaction IS NOT NULL AND received_on <= coalesce(end_date, DATE '9999-12-31')
GROUP BY window_id, product, reaction
HAVING interval_rows > 0
