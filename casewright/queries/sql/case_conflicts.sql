WITH cells AS (
    SELECT product, safetyreportid, row_seq, unnest(['received_on', 'is_serious', 'age', 'sex', 'country']) AS field,
        unnest([received_on::VARCHAR, if(serious IS NULL, NULL, is_serious)::VARCHAR, if(age = 0, 0, age)::VARCHAR,
            sex, country]) AS value
    FROM typed_rows
),
cases AS (
    SELECT product, field, count(DISTINCT value) AS n, first(value IS NULL ORDER BY row_seq) AS starts_blank
    FROM cells GROUP BY product, safetyreportid, field
)
SELECT product, field, count(*) AS cases, count(*) FILTER (n > 1) AS conflicting,
    count(*) FILTER (starts_blank AND n > 0) AS filled_later
FROM cases
GROUP BY product, field
