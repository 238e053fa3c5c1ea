SELECT request_id, product, report_id, report_title, section_ord, section_id, section_title,
    coalesce(array_to_string(evidence_keys, ','), '') AS evidence_keys, instructions
FROM requested_sections
