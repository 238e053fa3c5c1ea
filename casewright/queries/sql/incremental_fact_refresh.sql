SELECT product, evidence_key, ord, subkey, label, value_long, value_str, refreshed
FROM product_facts
JOIN (
    SELECT product, max(loaded_at) >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AS refreshed FROM icsr_rows GROUP BY product
) USING (product)
