-- The distinct evidence keys of each requested section; an unknown key has a warning.
SELECT request_id, product, report_id, section_ord, section_id, evidence_key,
    row_number() OVER (PARTITION BY request_id, section_ord ORDER BY min(mention))::INTEGER AS key_ord,
    CASE WHEN evidence_key NOT IN (
        'reporting_period', 'case_volume', 'demographics', 'top_reactions', 'top_serious_reactions', 'outcomes',
        'serious_cases_count', 'serious_criteria'
    ) THEN 'Warning: Key ' || evidence_key || ' not found in deterministic analyzer.' END AS warning
FROM (
    SELECT *, unnest(evidence_keys) AS evidence_key, generate_subscripts(evidence_keys, 1) AS mention
    FROM requested_sections
)
GROUP BY request_id, product, report_id, section_ord, section_id, evidence_key
