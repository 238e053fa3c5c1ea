SELECT row_seq, product, safetyreportid, received_on, is_serious, age, age_group FROM typed_rows
