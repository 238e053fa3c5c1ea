WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product, reaction) AS cases,
        count(DISTINCT safetyreportid) OVER (PARTITION BY product) AS all_cases
    FROM (
        SELECT DISTINCT product, safetyreportid, reaction FROM typed_rows
        WHERE safetyreportid IS NOT NULL AND reaction IS NOT NULL
    )
)
SELECT product, a.reaction AS reaction_a, b.reaction AS reaction_b, count(*) AS cases_both, a.cases AS cases_a,
    b.cases AS cases_b, count(*)::DOUBLE * a.all_cases / (a.cases::DOUBLE * b.cases) AS lift
FROM items a JOIN items b USING (product, safetyreportid)
WHERE a.reaction < b.reaction
GROUP BY product, a.reaction, b.reaction, a.cases, b.cases, a.all_cases
HAVING count(*) >= 3
