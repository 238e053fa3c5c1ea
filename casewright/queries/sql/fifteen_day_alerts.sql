SELECT row_seq, product, safetyreportid, received_on, sent_on, (sent_on - received_on)::INTEGER AS days_taken,
    CASE WHEN days_taken IS NULL THEN 'undated' WHEN days_taken < 0 THEN 'inconsistent'
        WHEN days_taken <= 15 THEN 'on_time' ELSE 'late' END AS status
FROM first_rows
WHERE is_serious
