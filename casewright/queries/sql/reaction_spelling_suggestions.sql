WITH names AS (SELECT lower(trim(term_name, ' ')) AS name, min(term_code) AS term_code FROM reaction_terms GROUP BY name),
unknown AS (
    SELECT lower(trim(patient_reaction_reactionmeddrapt, ' ')) AS spelling, count(*) AS row_count
    FROM icsr_rows WHERE spelling NOT IN (SELECT name FROM names) GROUP BY spelling
),
-- levenshtein counts bytes, so it only narrows the pairs down; one character is at most four of them.
near AS (
    SELECT * FROM unknown JOIN names ON abs(length(spelling) - length(name)) <= 1 AND levenshtein(spelling, name) <= 4
)
SELECT spelling, row_count, name AS suggestion, term_code
FROM near
WHERE list_bool_or([
    left(spelling, i) = left(name, i) AND (
        substr(spelling, i + 2) IN (substr(name, i + 1), substr(name, i + 2))
        OR substr(spelling, i + 1) = substr(name, i + 2)
    )
    FOR i IN range(length(name) + 1)
])
