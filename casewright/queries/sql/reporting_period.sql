SELECT product, min(received_on) AS first_date, max(received_on) AS last_date,
    coalesce(strftime(first_date, '%B %d, %Y'), 'Unknown') AS start_date,
    coalesce(strftime(last_date, '%B %d, %Y'), 'Unknown') AS end_date
FROM typed_rows
GROUP BY product
