WITH cases AS (SELECT * FROM typed_rows QUALIFY row_number() OVER (PARTITION BY safetyreportid ORDER BY row_seq) = 1),
counted AS (
    SELECT 'age_groups' AS breakdown, age_group AS label, count(row_seq) AS n
    FROM (SELECT unnest(['0-17', '18-64', '65+']) AS age_group) FULL JOIN cases USING (age_group) GROUP BY age_group
    UNION ALL SELECT 'sex', sex, count(*) FROM cases GROUP BY sex
    UNION ALL SELECT 'top_countries', country, count(*) FROM cases WHERE country IS NOT NULL GROUP BY country
)
SELECT breakdown, row_number() OVER (PARTITION BY breakdown ORDER BY n DESC, label NULLS LAST)::INTEGER AS ord,
    label, n AS cases
FROM counted
QUALIFY breakdown <> 'top_countries' OR ord <= 5
