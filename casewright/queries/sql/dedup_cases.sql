SELECT row_seq, product, safetyreportid, receivedate, serious, patient_patientonsetage, patient_patientsex,
    occurcountry, patient_reaction_reactionmeddrapt, patient_reaction_reactionoutcome, seriousnessdeath,
    seriousnesslifethreatening, seriousnesshospitalization, seriousnessdisabling, seriousnesscongenitalanomali,
    seriousnessother, row_count
FROM first_rows
