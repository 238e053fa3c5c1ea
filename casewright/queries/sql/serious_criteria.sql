SELECT product, ord, label AS criterion, value_long AS cases
FROM product_facts
WHERE evidence_key = 'serious_criteria' AND product IN (SELECT product FROM icsr_rows)
