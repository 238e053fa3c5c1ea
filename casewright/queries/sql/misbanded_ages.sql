WITH converted AS (
    SELECT product, age_group, lower(trim(patient_patientonsetageunit, ' ')) AS unit, CASE unit
        WHEN 'decade' THEN age * 10 WHEN 'month' THEN age / 12 WHEN 'week' THEN age * 7 / 365.25
        WHEN 'day' THEN age / 365.25 WHEN 'hour' THEN age / 24 / 365.25
    END AS in_years
    FROM first_rows
)
SELECT product, unit, age_group AS reported_band,
    CASE WHEN in_years <= 0 THEN NULL WHEN in_years <= 17 THEN '0-17' WHEN in_years <= 64 THEN '18-64'
        WHEN in_years <= 120 THEN '65+' END AS true_band,
    count(*) AS cases
FROM converted
WHERE in_years IS NOT NULL AND age_group IS DISTINCT FROM true_band
GROUP BY ALL
