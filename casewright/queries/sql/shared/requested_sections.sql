-- Each request with each section of its spec.
SELECT request_id, product, report_id, title AS report_title, system_prompt, section_ord,
    section.id AS section_id, section.title AS section_title, section.evidence_keys, section.instructions
FROM report_requests
JOIN (
    SELECT *, unnest(sections) AS section, generate_subscripts(sections, 1)::INTEGER AS section_ord FROM report_specs
) USING (report_id)
