SELECT product, safetyreportid, make_timestamp(epoch_us(min(loaded_at))) AS first_serious_at, count(*) AS serious_rows,
    count(*) FILTER (lower(seriousnessdeath) = 'yes') > 0 AS death_reported
FROM icsr_rows
WHERE lower(serious) = 'serious' AND safetyreportid IS NOT NULL
GROUP BY product, safetyreportid
