SELECT request_id, product, report_id, section_ord, section_id, evidence_key, warning
FROM requested_keys
WHERE warning IS NOT NULL
