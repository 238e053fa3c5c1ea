SELECT f.product,
    count(*) AS total_cases,
    count(*) FILTER (f.is_serious) AS serious_first,
    count(*) FILTER (n.is_serious) AS serious_newest,
    count(*) FILTER (n.is_serious AND NOT f.is_serious) AS upgraded,
    count(*) FILTER (f.is_serious AND NOT n.is_serious) AS downgraded
FROM first_rows f JOIN newest_rows n ON f.product = n.product AND f.safetyreportid IS NOT DISTINCT FROM n.safetyreportid
GROUP BY f.product
