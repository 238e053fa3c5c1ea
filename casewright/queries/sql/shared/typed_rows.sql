-- Every sheet row with its cleaned values.
SELECT
    * EXCLUDE (dates),
    dates[1] AS received_on,
    dates[2] AS version_date,
    dates[3] AS sent_on,
    coalesce(lower(serious) = 'serious', false) AS is_serious,
    CASE WHEN age <= 0 THEN NULL WHEN age <= 17 THEN '0-17' WHEN age <= 64 THEN '18-64' WHEN age <= 120 THEN '65+' END
        AS age_group,
    patient_patientsex AS sex,
    occurcountry AS country,
    patient_reaction_reactionmeddrapt AS reaction,
    patient_reaction_reactionoutcome AS outcome
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(day, '\d{8}|\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?') AND day NOT LIKE '0000%'
                THEN try_strptime(day, ['%Y%m%d', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE END
            FOR day IN [receivedate, receiptdate, transmissiondate]
        ] AS dates,
        CASE WHEN regexp_full_match(patient_patientonsetage, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(patient_patientonsetage AS DOUBLE))
            THEN try_cast(patient_patientonsetage AS DOUBLE) END AS age
    FROM icsr_rows
)
