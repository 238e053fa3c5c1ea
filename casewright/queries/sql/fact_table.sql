SELECT product, evidence_key, ord, subkey, label, value_long, value_str FROM product_facts
