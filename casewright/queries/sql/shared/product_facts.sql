-- The facts of every product that has rows or requests. `part` orders the pieces of one evidence key.
WITH products AS (SELECT product FROM icsr_rows UNION SELECT product FROM report_requests),
periods AS (
    SELECT product, min(received_on) AS first_day, max(received_on) AS last_day
    FROM products LEFT JOIN typed_rows USING (product)
    GROUP BY product
),
totals AS (
    SELECT product, unnest([
        ('case_volume', 1, 'total_cases', count(row_seq)),
        ('case_volume', 2, 'serious_cases', count(*) FILTER (is_serious)),
        ('case_volume', 3, 'non_serious_cases', count(*) FILTER (NOT is_serious)),
        ('serious_cases_count', 1, NULL, count(*) FILTER (is_serious)),
        ('serious_criteria', 1, 'seriousnessdeath', count(*) FILTER (lower(seriousnessdeath) = 'yes')),
        ('serious_criteria', 2, 'seriousnesslifethreatening',
            count(*) FILTER (lower(seriousnesslifethreatening) = 'yes')),
        ('serious_criteria', 3, 'seriousnesshospitalization',
            count(*) FILTER (lower(seriousnesshospitalization) = 'yes')),
        ('serious_criteria', 4, 'seriousnessdisabling', count(*) FILTER (lower(seriousnessdisabling) = 'yes')),
        ('serious_criteria', 5, 'seriousnesscongenitalanomali',
            count(*) FILTER (lower(seriousnesscongenitalanomali) = 'yes')),
        ('serious_criteria', 6, 'seriousnessother', count(*) FILTER (lower(seriousnessother) = 'yes'))
    ]::STRUCT(evidence_key VARCHAR, part INTEGER, label VARCHAR, n BIGINT)[], recursive := true)
    FROM products LEFT JOIN first_rows USING (product)
    GROUP BY product
),
bands AS (SELECT product, unnest(['0-17', '18-64', '65+']) AS age_group FROM products),
pieces AS (
    SELECT product, 'reporting_period' AS evidence_key, unnest([1, 2]) AS part, NULL::VARCHAR AS subkey,
        unnest(['start_date', 'end_date']) AS label, NULL::BIGINT AS n,
        unnest([coalesce(strftime(day, '%B %d, %Y'), 'Unknown') FOR day IN [first_day, last_day]]) AS value_str
    FROM periods
    UNION ALL SELECT product, evidence_key, part, NULL, label, n, NULL FROM totals
    UNION ALL SELECT product, 'demographics', 1, 'age_groups', age_group, count(row_seq), NULL
    FROM bands FULL JOIN first_rows USING (product, age_group) GROUP BY product, age_group
    UNION ALL SELECT product, 'demographics', 2, 'sex', sex, count(*), NULL FROM first_rows GROUP BY product, sex
    UNION ALL SELECT product, 'demographics', 3, 'top_countries', country, count(*), NULL
    FROM first_rows WHERE country IS NOT NULL GROUP BY product, country
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, country) <= 5
    UNION ALL SELECT product, 'top_reactions', 1, NULL, reaction, count(*), NULL
    FROM typed_rows WHERE reaction IS NOT NULL GROUP BY product, reaction
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, reaction) <= 5
    UNION ALL SELECT product, 'top_serious_reactions', 1, NULL, reaction, count(*), NULL
    FROM typed_rows WHERE reaction IS NOT NULL AND is_serious GROUP BY product, reaction
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, reaction) <= 5
    UNION ALL SELECT product, 'outcomes', 1, 'outcomes', outcome, count(*), NULL
    FROM typed_rows WHERE outcome IS NOT NULL GROUP BY product, outcome
)
SELECT product, evidence_key,
    row_number() OVER (PARTITION BY product, evidence_key ORDER BY part, n DESC, label NULLS LAST)::INTEGER AS ord,
    subkey, label, n AS value_long, value_str
FROM pieces
