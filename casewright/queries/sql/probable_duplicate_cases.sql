SELECT product, a.safetyreportid AS case_a, b.safetyreportid AS case_b,
    abs(a.received_on - b.received_on)::INTEGER AS days_apart
FROM first_rows a JOIN first_rows b USING (product, age, sex, country, reaction)
WHERE a.safetyreportid < b.safetyreportid AND abs(a.received_on - b.received_on) <= 14
