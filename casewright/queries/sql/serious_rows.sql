SELECT row_seq, product, safetyreportid, reaction, outcome,
    first_value(is_serious) OVER (PARTITION BY product, safetyreportid ORDER BY row_seq) AS case_is_serious
FROM typed_rows
QUALIFY is_serious
