WITH cells AS (
    SELECT product, field, value, value IS NOT NULL AND CASE field
        WHEN 'receivedate' THEN received_on IS NULL
        WHEN 'serious' THEN lower(value) NOT IN ('serious', 'not serious')
        WHEN 'patient_patientonsetage' THEN age_group IS NULL
        ELSE lower(value) NOT IN ('yes', 'no')
    END AS unusable
    FROM typed_rows UNPIVOT INCLUDE NULLS (value FOR field IN (
        receivedate, serious, patient_patientonsetage, seriousnessdeath, seriousnesslifethreatening,
        seriousnesshospitalization, seriousnessdisabling, seriousnesscongenitalanomali, seriousnessother
    ))
),
counted AS (SELECT product, field, value, unusable, count(*) AS n FROM cells GROUP BY ALL)
SELECT product, field,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (unusable), 0)::BIGINT AS unusable_rows,
    first(value ORDER BY n DESC, value) FILTER (unusable) AS commonest_unusable
FROM counted
GROUP BY product, field
