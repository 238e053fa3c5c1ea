-- Each requested section with its evidence packet.
WITH members AS (
    SELECT *, to_json(coalesce(label, 'NaN'))::VARCHAR || ':'
        || coalesce(value_long::VARCHAR, to_json(value_str)::VARCHAR) AS member
    FROM product_facts
),
key_values AS (
    SELECT request_id, section_ord, key_ord, evidence_key, CASE
        WHEN warning IS NOT NULL THEN to_json(warning)::VARCHAR
        WHEN evidence_key = 'serious_cases_count' THEN max(value_long)::VARCHAR
        WHEN evidence_key = 'outcomes' THEN concat('{"outcomes":{', string_agg(member, ',' ORDER BY ord), '}}')
        WHEN evidence_key = 'demographics' THEN concat(
            '{"age_groups":{', string_agg(member, ',' ORDER BY ord) FILTER (subkey = 'age_groups'),
            '},"sex":{', string_agg(member, ',' ORDER BY ord) FILTER (subkey = 'sex'),
            '},"top_countries":{', string_agg(member, ',' ORDER BY ord) FILTER (subkey = 'top_countries'), '}}'
        )
        ELSE concat('{', string_agg(member, ',' ORDER BY ord), '}')
    END AS value
    FROM requested_keys LEFT JOIN members USING (product, evidence_key)
    GROUP BY request_id, section_ord, key_ord, evidence_key, warning
)
SELECT * EXCLUDE (body), concat('{', body, '}') AS evidence_packet
FROM requested_sections
LEFT JOIN (
    SELECT request_id, section_ord,
        string_agg(to_json(evidence_key)::VARCHAR || ':' || value, ',' ORDER BY key_ord) AS body
    FROM key_values GROUP BY request_id, section_ord
) USING (request_id, section_ord)
