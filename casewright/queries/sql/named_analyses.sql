SELECT request_id, section_ord, evidence_key, ord::INTEGER AS ord, label, n
FROM requested_keys
JOIN (
    SELECT product, 'cases_by_year' AS evidence_key,
        row_number() OVER (PARTITION BY product ORDER BY year(received_on)) AS ord,
        year(received_on)::VARCHAR AS label, count(*) AS n
    FROM first_rows WHERE received_on IS NOT NULL GROUP BY product, year(received_on)
    UNION ALL
    SELECT product, 'fatal_reactions', row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, reaction) AS ord,
        reaction, count(*)
    FROM typed_rows WHERE reaction IS NOT NULL AND lower(outcome) = 'fatal' GROUP BY product, reaction QUALIFY ord <= 5
) USING (product, evidence_key)
