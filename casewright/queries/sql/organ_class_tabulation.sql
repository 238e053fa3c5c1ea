WITH RECURSIVE classified (term_code, organ_class) AS (
    SELECT term_code, term_name FROM reaction_terms WHERE term_kind = 'organ_class'
    UNION ALL
    SELECT child.term_code, organ_class FROM reaction_terms child JOIN classified ON parent_code = classified.term_code
    WHERE term_kind <> 'organ_class'
),
names AS (SELECT lower(trim(term_name, ' ')) AS name, min(term_code) AS term_code FROM reaction_terms GROUP BY name)
SELECT product, coalesce(organ_class, 'Unclassified') AS organ_class, count(*) AS row_count,
    count(*) FILTER (is_serious) AS serious_rows, count(DISTINCT [safetyreportid]) AS cases
FROM typed_rows LEFT JOIN names ON name = lower(trim(reaction, ' ')) LEFT JOIN classified USING (term_code)
WHERE reaction IS NOT NULL
GROUP BY ALL
