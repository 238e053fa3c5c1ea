SELECT c.row_seq, c.product, c.safetyreportid, c.version_date, c.serious, count(*) AS rows_seen,
    make_timestamp(epoch_us(min(r.loaded_at))) AS first_loaded_at,
    make_timestamp(epoch_us(max(r.loaded_at))) AS last_loaded_at
FROM newest_rows c JOIN icsr_rows r ON c.product = r.product AND c.safetyreportid IS NOT DISTINCT FROM r.safetyreportid
GROUP BY ALL
