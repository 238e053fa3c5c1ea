SELECT product, subkey AS breakdown, row_number() OVER (PARTITION BY product, subkey ORDER BY ord)::INTEGER AS ord,
    label, value_long AS cases
FROM product_facts
WHERE evidence_key = 'demographics' AND product IN (SELECT product FROM icsr_rows)
