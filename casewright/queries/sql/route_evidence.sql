SELECT request_id, section_ord, key_ord, evidence_key, coalesce(ord, 0) AS ord, subkey, label, value_long,
    coalesce(warning, value_str) AS value_str
FROM requested_keys LEFT JOIN product_facts USING (product, evidence_key)
