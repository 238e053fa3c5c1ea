SELECT c.row_seq, c.product, c.safetyreportid, c.received_on, c.is_serious, c.patient_patientonsetage,
    c.patient_patientsex, c.occurcountry,
    coalesce(string_agg(DISTINCT r.reaction, '; ' ORDER BY r.reaction), '') AS reactions,
    coalesce(string_agg(DISTINCT r.outcome, '; ' ORDER BY r.outcome), '') AS outcomes,
    count(*) AS row_count
FROM first_rows c JOIN typed_rows r ON c.product = r.product AND c.safetyreportid IS NOT DISTINCT FROM r.safetyreportid
GROUP BY ALL
